"""Column expressions: text, URLs, HTML and CSV."""
