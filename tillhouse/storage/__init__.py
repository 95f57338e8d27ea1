"""Table stores with atomic commits, and scratch storage for intermediate results."""
