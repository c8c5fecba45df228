"""Lightweight classifiers for prioritizing LLM calls and doctors' review time."""
