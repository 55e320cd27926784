"""Crowd-density analytics on drone reports, built on Spark DataFrames.

Drones publish JSON reports of how many people they see on how much ground.
This package decodes those reports in batch and as streams, raises alerts
where a crowd is dangerously dense, routes the alerts to chat channels,
archives reports, summarises each drone, and maintains the time series,
latest-state table and heat map behind a live map.

Layout:

* ``functions``: column expressions (decoding, clock parsing, sectors, number text).
* ``operators``: ``DataFrame -> DataFrame`` building blocks.
* ``sources``: readers and writers for topics, the archive and the points store.
* ``streaming``: Structured Streaming jobs with checkpoints.
* ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
