"""Shared query plan helpers: skew-aware joins and aggregations, optimizer barriers and materialization."""
