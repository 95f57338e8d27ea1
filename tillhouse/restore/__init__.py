"""Restore a branch's operational tables from the warehouse."""
