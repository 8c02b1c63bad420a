"""A Spark data warehouse that builds facts, marts and analyses from raw flight records."""

__version__ = "0.1.0"
