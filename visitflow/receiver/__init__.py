"""Receiver jobs: validate request bodies, maintain dashboard tables and monitor data quality."""
