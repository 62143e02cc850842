"""flightwx: flight-delay and weather analytics on Spark.

Stored flight-status polls and weather forecasts are flattened into typed tables, cleaned
and deduplicated, reduced to one weather row per site and three-hour slot, joined, and
reported on (delays by route, airline, time and weather, status history, data quality and
a delay regression), in batch and as incremental streams."""

__version__ = "0.1.0"
