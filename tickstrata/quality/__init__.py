"""Data tests, the mart quality gate, and audits for missing, duplicate and late data."""
