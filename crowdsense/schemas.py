"""The one declared report schema, and the shapes derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

POSITION = T.StructType(
    [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)

# A drone report as sent on the wire and stored in the archive.
REPORT = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("pos", POSITION),
        T.StructField("nbPeople", T.IntegerType()),
        T.StructField("surface", T.IntegerType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("battery", T.IntegerType()),
        T.StructField("temperature", T.IntegerType()),
    ]
)

# An alert is a report plus the density that raised it.
ALERT = T.StructType(REPORT.fields + [T.StructField("density", T.DoubleType())])

# A message as a topic hands it over: Kafka's row layout.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The archive keeps the source message's seq in front of the report.
ARCHIVE = T.StructType([T.StructField("seq", T.LongType())] + REPORT.fields)

# A time-series point, wide: one row per measurement, drone and second.
POINT = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("nbPeople", T.LongType()),
        T.StructField("density", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)
POINT_FIELDS = ["lon", "lat", "nbPeople", "density"]
POINT_KEY = ["measurement", "id", "time"]
