"""Readers and writers: archives, bronze text, snapshot folders, keyed tables and the catalog."""
