"""Structured Streaming jobs over landed request files and the audit log."""
