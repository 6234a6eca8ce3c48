"""Readers, typing and writers of the source exports and reports."""
