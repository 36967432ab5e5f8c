"""Readers for the rating tables and for raw ``::``-delimited line files."""
