"""Change tracking for record updates that the insert-only warehouse would otherwise miss."""
