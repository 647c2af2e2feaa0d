"""Readers and writers for the audit's tables and files."""
