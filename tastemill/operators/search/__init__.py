"""Top-k similarity search for every vector in a table, without a full cross join."""
