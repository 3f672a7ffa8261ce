"""Readers for stored tables, message topics and directories of text files."""
