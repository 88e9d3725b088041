"""Structured Streaming jobs for incoming pages, requests, records and exports."""
