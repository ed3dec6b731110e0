"""Reusable DataFrame operators over column names."""
