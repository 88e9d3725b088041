"""Models trained on listings, saved as Spark ML pipelines for later scoring."""
