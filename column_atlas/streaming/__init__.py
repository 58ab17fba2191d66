"""Profiles kept current by Structured Streaming as rows and datasets arrive."""
