"""Find and remove benchmark passages in training documents with an FM-index per shard."""
