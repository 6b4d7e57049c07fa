"""Readers and writers: given tables, landed page files, silver and the star."""
