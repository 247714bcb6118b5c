"""Sinks: document store upserts and JSON-lines files."""
