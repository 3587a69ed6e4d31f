"""Reusable DataFrame operators: version ranking, top-k, quality checks, sketches, graphs."""
