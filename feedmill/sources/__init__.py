"""Readers for landing tables, text files, stored datasets and file listings."""
