"""daypanel: Spark jobs for entity-by-day public-health and weather panels."""

__version__ = "0.1.0"
