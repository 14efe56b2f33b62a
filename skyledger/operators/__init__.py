"""Reusable DataFrame operators, independent of the weather domain and of table storage."""
