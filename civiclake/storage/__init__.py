"""Storage layer for the tables, raw archive and journals written by jobs."""
