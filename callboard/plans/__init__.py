"""Plans of the callboard package."""
