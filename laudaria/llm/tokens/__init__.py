"""Count tokens, pack them into sequences and store them as Simple-8b files."""
