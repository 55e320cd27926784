"""Small inputs the tests build row by row. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from crowdsense.schemas import ENVELOPE

SEND_TIME = dt.datetime(2024, 2, 1, 0, 0, 0)

# The eight golden reports: seq, id, clock text, lat, lon, people, surface, speed, battery, temperature.
GOLDEN = [
    (1, 0, "31/01/24 23:59:58", 48.83, 2.30, 700, 100, 25, 90, 20),
    (2, 0, "01/02/24 00:00:00", 48.83, 2.36, 799, 100, 30, 80, 40),
    (3, 0, "01/02/24 00:00:02", 48.88, 2.30, 300, 300, 32, 70, 75),
    (4, 1, "01/02/24 00:00:00", 48.88, 2.36, 1425, 200, 26, 60, 30),
    (5, 1, "01/02/24 00:00:00", 48.855, 2.335, 1500, 200, 34, 50, 50),
    (6, 2, "31/01/24 22:00:02", 48.82, 2.28, 1435, 200, 28, 10, 79),
    (7, 2, "31/01/24 22:00:00", 48.89, 2.39, 500, 0, 30, 12, 21),
    (8, 3, "31/01/24 22:00:01", 49.5, 6.0, 140, 350, 30, 80, 42),
]


def report_json(row) -> str:
    _, rid, ts, lat, lon, people, surface, speed, battery, temp = row
    return json.dumps({
        "id": rid, "timestamp": ts, "pos": {"lat": lat, "lon": lon}, "nbPeople": people,
        "surface": surface, "speed": speed, "battery": battery, "temperature": temp,
    })


def envelope_rows(values, partition: int = 0, topic: str = "reports", start_offset: int = 1):
    """Kafka-shaped rows for message bodies; offsets count up from ``start_offset``."""
    rows = []
    for i, v in enumerate(values):
        body = v if isinstance(v, bytes) else v.encode("utf-8")
        rows.append((b"k", body, topic, partition, start_offset + i, SEND_TIME, 0))
    return rows


def messages(spark, values, partition: int = 0, start_offset: int = 1):
    return spark.createDataFrame(envelope_rows(values, partition, start_offset=start_offset), ENVELOPE)


def golden_messages(spark):
    """The golden reports as messages on partition 0 with offset = seq."""
    return messages(spark, [report_json(r) for r in GOLDEN], partition=0, start_offset=1)


def golden_archive(spark):
    from crowdsense.schemas import ARCHIVE

    rows = [
        (seq, rid, ts, (lat, lon), people, surface, speed, battery, temp)
        for seq, rid, ts, lat, lon, people, surface, speed, battery, temp in GOLDEN
    ]
    return spark.createDataFrame(rows, ARCHIVE)
