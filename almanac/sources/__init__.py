"""Readers for stored tables, snapshot documents, index pages, data files and HTTP."""
