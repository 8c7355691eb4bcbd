"""Readers and writers for the marketplace tables, landing files and reports."""
