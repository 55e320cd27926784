"""Alert notices: a structured card for each sector channel, an eight-line
text for each recipient chat, and the outbox both are appended to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsense.functions.text import fixed2_even, round2_short, short_text

# Card colour (red) and the link every card carries to the live map.
CARD_COLOR = 0xFF0000
MAP_URL = "/live-map"

OUTBOX_COLUMNS = ["channel", "destination", "seq", "id", "event_time", "sector", "density_text", "body"]


def _field(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), value.alias("value"))


def sector_cards(routed: DataFrame, map_url: str = MAP_URL) -> DataFrame:
    """A red card per routed alert: title, location, then Date, Time, Sector,
    People, Area, Density and a link to the map, in that order.

    Density is rounded to two decimals from the exact binary value (ties to
    even) and printed in its shortest form: 7.5, 7.12, 8.0.
    """
    cards = routed.select(
        "seq", "destination", "sector", "id", "event_time",
        F.concat(short_text("lat"), F.lit(","), short_text("lon")).alias("location"),
        F.date_format("event_time", "dd/MM/yy").alias("date"),
        F.date_format("event_time", "HH:mm:ss").alias("clock"),
        F.col("nbPeople").alias("people"),
        F.concat(F.col("surface").cast("string"), F.lit(" m²")).alias("area"),
        round2_short("density").alias("density_text"),
    )
    card = F.to_json(
        F.struct(
            F.lit("Crowd above the safe limit").alias("title"),
            F.concat(F.lit("Seen by a drone at "), F.col("location")).alias("description"),
            F.lit(CARD_COLOR).alias("color"),
            F.array(
                _field("Date", F.col("date")),
                _field("Time", F.col("clock")),
                _field("Sector", F.col("sector")),
                _field("People", F.col("people").cast("string")),
                _field("Area", F.col("area")),
                _field("Density", F.concat(F.col("density_text"), F.lit(" on each m²"))),
                _field("Map", F.lit(map_url)),
            ).alias("fields"),
        )
    )
    return cards.withColumn("card", card)


def recipient_texts(copies: DataFrame) -> DataFrame:
    """An eight-line notice per alert and recipient: heading, location, time
    as sent, people, density with exactly two decimals (exact binary value,
    ties to even), area, sector and the call to act."""
    texts = copies.select(
        "seq", "destination", "sector", "id", "event_time",
        F.concat(short_text("lat"), F.lit(", "), short_text("lon")).alias("location"),
        F.col("timestamp").alias("time_text"),
        F.col("nbPeople").alias("people"),
        fixed2_even("density").alias("density_text"),
        F.concat(F.col("surface").cast("string"), F.lit(" m²")).alias("area"),
    )
    body = F.concat_ws(
        "\n",
        F.lit("A crowd has grown too dense"),
        F.concat(F.lit("at "), F.col("location")),
        F.concat(F.lit("drone clock "), F.col("time_text")),
        F.concat(F.col("people").cast("string"), F.lit(" persons counted")),
        F.concat(F.col("density_text"), F.lit(" on each m²")),
        F.concat(F.lit("within "), F.col("area")),
        F.concat(F.lit("in city sector "), F.col("sector")),
        F.lit("Please send the nearest team to make room."),
    )
    return texts.withColumn("body", body)


def outbox_rows(cards: DataFrame, texts: DataFrame) -> DataFrame:
    """Cards and texts in the outbox's one shape, tagged by channel."""
    return cards.select(
        F.lit("card").alias("channel"), "destination", "seq", "id", "event_time", "sector",
        "density_text", F.col("card").alias("body"),
    ).unionByName(
        texts.select(
            F.lit("text").alias("channel"), "destination", "seq", "id", "event_time", "sector",
            "density_text", "body",
        )
    )
