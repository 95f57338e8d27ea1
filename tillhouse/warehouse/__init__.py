"""Jobs that load and maintain the star schema and the weekly mart."""
