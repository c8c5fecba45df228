"""Cluster near-duplicate documents using SimHash."""
