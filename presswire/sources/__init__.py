"""Readers for tables, raw export files and the outlet-domain file."""
