"""Sources of the callboard package."""
