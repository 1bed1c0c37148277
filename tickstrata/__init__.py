"""A lakehouse for exchange trades on Spark: from raw feed frames to tested marts and market analytics."""

__version__ = "0.2.0"
