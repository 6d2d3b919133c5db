"""End-to-end jobs over a folder of marketing tables."""
