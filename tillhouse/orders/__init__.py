"""Transform raw order lines into consistent orders."""
