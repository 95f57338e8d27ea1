"""Table definitions: columns, types, keys, domains and relationships."""
