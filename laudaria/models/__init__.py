"""Pluggable language model backends: a hosted service, or a replay of its logged responses."""
