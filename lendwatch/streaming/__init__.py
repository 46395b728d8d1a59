"""Structured Streaming jobs: scoring arriving applications and keeping outcome and decision tables."""
