"""Market analytics on listings, producing tables for exploratory analysis and dashboards."""
