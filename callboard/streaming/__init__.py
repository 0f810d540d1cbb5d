"""Streaming of the callboard package."""
