"""DataFrame operators for extraction, links and deduplication, and the underlying skew-safe algorithms."""
