"""Readers and writers for the record tables."""
