"""Data quality checks and repairs for crawls, page layouts and scraped records."""
