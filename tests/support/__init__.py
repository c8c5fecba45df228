"""Test data, pure-Python reference implementations, and helpers for comparing results."""
