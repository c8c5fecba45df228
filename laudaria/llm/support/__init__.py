"""Shared utilities for corpus operators: text arrays, in-task batch processing and row-level joins."""
