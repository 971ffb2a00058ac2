"""Readers for the text formats: plain-text folders, trade CSV files and stored matrices."""
