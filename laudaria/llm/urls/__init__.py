"""Allow or block URLs using site rules and blocklists, with a blocked Bloom filter as a prefilter."""
