"""Readers and writers for feeds, pipeline tables, the CSV archive and the forecast document."""
