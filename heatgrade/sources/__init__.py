"""Readers for the source tables and writers for job outputs."""
