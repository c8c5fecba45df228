"""End-to-end batch jobs. Each job writes its output and returns it, read back from storage."""
