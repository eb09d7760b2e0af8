"""Readers of the input tables, the warehouse table layer and the HTTP fetcher."""
