"""Readers that convert each of the feed's source formats into records."""
