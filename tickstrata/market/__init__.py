"""Market analytics over Silver trades."""
