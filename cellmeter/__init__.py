"""Mobile-network usage metering on Spark.

Decodes device and antenna telemetry messages, enriches them with subscriber and
antenna dimensions, totals bytes over event-time windows, flags subscribers over
their hourly quota and summarises antenna health. The same DataFrame functions
serve Structured Streaming and the hourly batch jobs.
"""

__all__ = ["schemas"]
