"""Readers and writers: CSV landing folders, catalog tables, JSON Lines, folder listings."""
