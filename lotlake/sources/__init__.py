"""Readers and writers for the data lake and its tables."""
