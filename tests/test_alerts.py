"""The alert rule, sectors, routing, copies and notice text on the golden reports."""

from pyspark.sql import functions as F

from crowdsense.operators import alerts as A
from crowdsense.operators import notify as N
from crowdsense.operators.messages import decode_envelope
from crowdsense.plans import alerts as P
from crowdsense.schemas import REPORT
from crowdsense.streaming.alerts import alert_messages
from tests.builders import golden_messages
from tests.oracle import compare_with_sql, same_rows


def golden_reports(spark):
    reports = A.with_density(decode_envelope(golden_messages(spark), REPORT))
    return A.with_sector(reports).withColumn("whole", A.whole_density())


def test_density_whole_density_and_sector(spark):
    rows = {r.seq: r for r in golden_reports(spark).collect()}
    expect = {
        1: (7.0, 7, "1"), 2: (7.99, 7, "2"), 3: (1.0, 1, "3"), 4: (7.125, 7, "4"),
        5: (7.5, 7, "1"), 6: (7.175, 7, "1"), 7: (None, None, "4"), 8: (0.4, 0, "4"),
    }
    for seq, (density, whole, sector) in expect.items():
        r = rows[seq]
        assert (r.density, r.whole, r.sector) == (density, whole, sector), seq


def test_alert_rule_is_strict(spark):
    alerts = A.detect_alerts(golden_reports(spark))
    assert sorted(r.seq for r in alerts.collect()) == [2, 4, 5, 6]


def _routes(spark):
    return spark.createDataFrame(
        [("1", "channel-1"), ("2", "channel-2"), ("3", "channel-3"), ("4", None)], "sector string, destination string"
    )


def _recipients(spark):
    return spark.createDataFrame([("chat-1",), ("chat-2",), ("chat-3",)], "destination string")


def test_routing_and_fan_out(spark):
    alerts = A.detect_alerts(golden_reports(spark))
    routed = A.route_alerts(alerts, _routes(spark))
    assert sorted(r.seq for r in routed.collect()) == [2, 5, 6]
    assert A.fan_out_alerts(alerts, _recipients(spark)).count() == 12


def test_card_and_text_rounding(spark):
    alerts = A.detect_alerts(golden_reports(spark))
    cards = {r.seq: r for r in N.sector_cards(A.route_alerts(alerts, _routes(spark))).collect()}
    assert cards[5].density_text == "7.5"
    assert cards[6].density_text == "7.17"
    assert cards[2].density_text == "7.99"
    assert cards[5].location == "48.855,2.335"
    assert (cards[2].date, cards[2].clock) == ("01/02/24", "00:00:00")
    texts = {r.seq: r for r in N.recipient_texts(A.fan_out_alerts(alerts, _recipients(spark))).collect()}
    assert texts[5].density_text == "7.50"
    assert texts[4].density_text == "7.12"
    assert texts[6].density_text == "7.17"
    assert texts[5].location == "48.855, 2.335"
    assert len(texts[5].body.split("\n")) == 8
    assert texts[5].area == "200 m²"


def test_alert_messages_round_trip(spark):
    import json

    rows = alert_messages(golden_messages(spark)).collect()
    assert sorted(r.seq for r in rows) == [2, 4, 5, 6]
    for r in rows:
        body = json.loads(r.value)
        assert r.key == str(body["id"])
        assert body["density"] == body["nbPeople"] / body["surface"]
        assert set(body) == {"id", "timestamp", "pos", "nbPeople", "surface", "speed", "battery", "temperature", "density"}


def test_route_join_broadcasts_the_checked_routes(spark):
    alerts = A.detect_alerts(golden_reports(spark))
    plan = A.route_alerts(alerts, _routes(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_jobs_match_sql(spark, sf01):
    for job, sql in [
        (P.dangerous_crowds, P.DANGEROUS_CROWDS_SQL),
        (P.decode_alerts, P.DECODED_ALERTS_SQL),
        (P.route_alerts, P.ROUTE_ALERTS_SQL),
        (P.fan_out_alerts, P.FAN_OUT_ALERTS_SQL),
        (P.backfill_alerts, P.BACKFILL_ALERTS_SQL),
        (P.notify_recipients, P.NOTIFY_RECIPIENTS_SQL),
        (P.notify_sector_channels, P.NOTIFY_SECTOR_CHANNELS_SQL),
    ]:
        assert compare_with_sql(job(spark, sf01), sf01, sql) > 0


def test_notices_agree_with_routing(spark, sf01):
    cards = P.notify_sector_channels(spark, sf01).select("seq", "destination")
    routed = P.route_alerts(spark, sf01).select("seq", "destination")
    assert same_rows(cards, routed)
    texts = P.notify_recipients(spark, sf01)
    assert texts.count() == P.fan_out_alerts(spark, sf01).count()
    assert texts.where(~F.col("density_text").rlike(r"^\d+\.\d\d$")).count() == 0


def test_fan_out_copies_every_alert_to_every_chat(spark):
    alerts = spark.createDataFrame([(i,) for i in range(40)], "seq long")
    chats = spark.createDataFrame([(f"chat-{i}",) for i in range(23)], "destination string")
    rows = A.fan_out_alerts(alerts, chats).collect()
    assert len(rows) == len({(r.seq, r.destination) for r in rows}) == 40 * 23


def test_report_seq_travels_in_kafka_headers(spark):
    from crowdsense.streaming.alerts import seq_header, with_source_seq

    alerts = alert_messages(golden_messages(spark))
    on_kafka = alerts.select(
        "key", F.col("value").cast("binary").alias("value"), F.lit(7).alias("partition"),
        F.lit(99).cast("bigint").alias("offset"), seq_header("seq").alias("headers"),
    )
    assert sorted(r.seq for r in with_source_seq(on_kafka).collect()) == [2, 4, 5, 6]
    bare = on_kafka.drop("headers")
    assert {r.seq for r in with_source_seq(bare).collect()} == {7 * 10**12 + 99}



def test_notices_land_in_the_outbox(spark, sf001, scratch):
    from crowdsense.streaming.notify import read_outbox

    cards = P.notify_sector_channels(spark, sf001, f"{scratch}/outbox")
    texts = P.notify_recipients(spark, sf001, f"{scratch}/outbox")
    sent = {r.channel: r["count"] for r in read_outbox(spark, f"{scratch}/outbox").groupBy("channel").count().collect()}
    assert sent == {"card": cards.count(), "text": texts.count()}
