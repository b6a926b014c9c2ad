"""Shared folders, intermediate results and tables that are updated in place."""
