"""Sales, retention and market analytics for networks of real-estate agents, built on PySpark."""

__version__ = "0.1.0"
