"""ML models for Silver trades. Each is fitted on aggregates, so training does not iterate over individual trades."""
