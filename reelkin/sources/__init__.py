"""Readers and writers: typed tables, delimited text files and stored results."""
