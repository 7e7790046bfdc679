"""Readers for raw archives, catalog tables and manifests, and archive landing."""
