"""urbanflux: city weather, bike-share and air-quality analytics on Spark.

Raw landed feeds (weather CSV lines, bike snapshot records, nested air
documents) are cleaned into typed tables and aggregated into daily
indicators per city, all as DataFrame transformations that Spark plans
and distributes.
"""

__all__ = ["config", "session"]
