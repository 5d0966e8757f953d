"""Readers and writers for tables, CSV exchange files and report archives."""
