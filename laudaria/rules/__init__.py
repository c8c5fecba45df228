"""Rule-based extraction using a vocabulary and fixed regex patterns, built as Spark expressions.

Each report is split into sections and sentences (`sentences`), vocabulary terms are matched in the
non-negated part of each sentence (`matching`), findings are mapped to passages (`passages`), and
rules extract the template fields from the result. Every step operates on array columns within a
single row, so there is no shuffle, no Python worker and no skew from duplicate texts or visits.
"""
