"""Operators of the callboard package."""
