"""Input tables, raw downloads and output storage."""
