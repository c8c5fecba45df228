"""Incremental file streaming jobs. Each processes the available data, stops, and resumes on the next run.

No job uses a watermark: duplicates and corrections may arrive months late and must still be detected.
"""
