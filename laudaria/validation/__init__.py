"""Template conformance and cross-field consistency checks for documents.

Each check adds an array of violations, structs of `caminho` and `regra`, to the document's row.
"""
