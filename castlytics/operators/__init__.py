"""DataFrame operators: each takes platform tables and returns a lazy DataFrame."""
