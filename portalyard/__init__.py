"""Spark jobs for open-data portals: catalog harvesting and search, dataset profiling and relationship discovery."""

__version__ = "0.1.0"
