"""Tillhouse: Spark jobs for a multi-branch retail data warehouse."""

__version__ = "0.1.0"
