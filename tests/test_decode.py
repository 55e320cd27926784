"""Decoding report messages: bad inputs, copies, resent messages, clock text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdsense.operators import messages as M
from tests.builders import messages


def decoded_by_offset(spark, values):
    df = M.decode_reports(messages(spark, values))
    return {r.seq: r for r in df.collect()}


GOOD = '{"id":1,"timestamp":"01/02/24 10:00:00","pos":{"lat":48.85,"lon":2.3},"nbPeople":800,"surface":100,"speed":30,"battery":50,"temperature":40}'


def test_bad_bodies_decode_to_nulls_and_are_malformed(spark):
    # Corrupted bodies made up for the test.
    values = ["nope", '{"id":1,"timest', '[{"id":1}]', "", "{}", GOOD]
    rows = decoded_by_offset(spark, values)
    for offset in range(1, 6):
        r = rows[offset]
        assert r.id is None and r.nbPeople is None and r.malformed
    assert not rows[6].malformed and rows[6].id == 1


def test_message_without_a_body_is_malformed(spark):
    empty = messages(spark, [GOOD]).withColumn("value", F.lit(None).cast("binary"))
    (row,) = M.decode_envelope(empty, keep=("value",)).collect()
    assert (row.seq, row.value, row.id, row.timestamp, row.lat, row.event_time, row.bad_type) == (1, None, None, None, None, None, True)


def test_wrong_typed_field_is_null_and_others_kept(spark):
    values = [
        '{"id":"x","timestamp":"01/02/24 10:00:00","pos":{"lat":48.85,"lon":2.3},"nbPeople":800,"surface":100}',
        '{"id":2,"timestamp":"01/02/24 10:00:00","pos":{"lat":48.85,"lon":2.3},"nbPeople":8.5,"surface":100}',
        '{"id":3000000000,"timestamp":"01/02/24 10:00:00","pos":{"lat":48.85,"lon":2.3},"nbPeople":8,"surface":1}',
    ]
    rows = decoded_by_offset(spark, values)
    assert rows[1].id is None and rows[1].nbPeople == 800 and rows[1].malformed
    assert rows[2].nbPeople is None and rows[2].id == 2 and rows[2].malformed
    assert rows[3].id is None and rows[3].nbPeople == 8 and rows[3].malformed


def test_names_match_exactly_and_unknown_fields_are_ignored(spark):
    values = [
        '{"id":1,"timestamp":"01/02/24 10:00:00","pos":{"lon":2.3,"lat":48.85},"nbpeople":800,"surface":100}',
        '{"id":1,"timestamp":"01/02/24 10:00:00","pos":{"lon":2.3,"lat":48.85},"nbPeople":800,"surface":100,"fw":"v1","diag":"' + "ab" * 3000 + '"}',
    ]
    rows = decoded_by_offset(spark, values)
    assert rows[1].nbPeople is None and rows[1].lat == 48.85 and rows[1].lon == 2.3 and rows[1].malformed
    assert rows[2].nbPeople == 800 and not rows[2].malformed


@pytest.mark.parametrize(
    "text, expected",
    [
        ("04/07/99 13:33:03", dt.datetime(2099, 7, 4, 13, 33, 3)),
        ("29/03/24 08:00:01", dt.datetime(2024, 3, 29, 8, 0, 1)),
        ("31/02/24 00:00:00", None),
        ("04/07/24 24:00:00", None),
        ("4/7/24 13:33:03", None),
        ("04/07/2024 13:33:03", None),
        (" 29/03/24 08:00:01", None),
        ("2023-07-04T13:33:03.969Z", dt.datetime(2023, 7, 4, 13, 33, 3)),
        ("2024-03-29T05:00:22+01:00", dt.datetime(2024, 3, 29, 4, 0, 22)),
        ("2024-03-29T05:00:22", None),
        ("", None),
    ],
)
def test_clock_text(spark, text, expected):
    body = '{"id":1,"timestamp":"%s","pos":{"lat":48.85,"lon":2.3},"nbPeople":8,"surface":1}' % text
    times = M.report_times(messages(spark, [body])).collect()
    assert len(times) == 1
    assert times[0].event_time == expected
    if expected is not None:
        assert times[0].epoch_ms % 1000 == 0


def test_copies_count_once_and_resent_messages_count_again(spark):
    from crowdsense.schemas import ENVELOPE
    from tests.builders import envelope_rows

    rows = envelope_rows([GOOD, GOOD, GOOD])  # offsets 1, 2, 3: a message resent twice
    rows.append(rows[0])  # the first exported twice, verbatim
    df = spark.createDataFrame(rows, ENVELOPE)
    assert M.decode_reports(df).count() == 3
    counts = M.message_counts(df).collect()[0]
    assert (counts.messages, counts.malformed, counts.valid) == (3, 0, 3)


def test_split_is_a_partition_of_the_messages(spark):
    values = ["nope", "", "{}", GOOD, GOOD.replace('"id":1', '"id":"1"')]
    df = messages(spark, values)
    good, bad = M.split_malformed(df)
    good_seqs = {r.seq for r in good.collect()}
    bad_rows = {r.seq: r.raw for r in bad.collect()}
    assert good_seqs == {4}
    assert set(bad_rows) == {1, 2, 3, 5}
    assert bad_rows[2] == ""
    assert bad_rows[1] == "nope"


def test_seq_combines_partition_and_offset(spark):
    df = messages(spark, [GOOD], partition=2, start_offset=17)
    assert M.decode_reports(df).collect()[0].seq == 2 * 10**12 + 17


def test_wire_clock_round_trip(spark):
    from crowdsense.operators.messages import with_event_time, with_wire_timestamp

    rows = spark.createDataFrame([("29/03/24 08:00:01",), ("2024-03-29T05:00:22.574Z",)], "timestamp string")
    back = with_wire_timestamp(with_event_time(rows)).collect()
    assert [r.timestamp for r in back] == ["29/03/24 08:00:01", "29/03/24 05:00:22"]


def test_batch_topic_reader(spark, sf001):
    from crowdsense.sources.tables import read_topic, table_path

    topic = read_topic(spark, table_path(sf001, "report_messages"))
    assert M.decode_reports(topic).count() > 0


def test_text_field_of_another_json_type_is_refused(spark):
    # Clock fields of the wrong JSON type, made up for the test.
    values = [
        '{"id":1,"timestamp":123,"pos":{"lat":48.85,"lon":2.3},"nbPeople":8,"surface":1}',
        '{"id":1,"timestamp":{"a":1},"pos":{"lat":48.85,"lon":2.3},"nbPeople":8,"surface":1}',
        '{"id":1,"timestamp":null,"pos":{"lat":48.85,"lon":2.3},"nbPeople":8,"surface":1}',
        '{"id":1,"timestamp":"01/02/24 10:00:00","pos":{"lat":48.85,"lon":2.3},"nbPeople":8,"surface":1}',
    ]
    rows = decoded_by_offset(spark, values)
    assert rows[1].timestamp is None and rows[1].malformed and rows[1].nbPeople == 8
    assert rows[2].timestamp is None and rows[2].malformed
    assert rows[3].timestamp is None and rows[3].malformed
    assert rows[4].timestamp == "01/02/24 10:00:00" and not rows[4].malformed


def test_not_a_number_text_is_refused(spark):
    # Number fields holding text, made up for the test.
    values = [
        '{"id":1,"timestamp":"01/02/24 10:00:00","pos":{"lat":"NaN","lon":2.3},"nbPeople":8,"surface":1}',
        '{"id":1,"timestamp":"01/02/24 10:00:00","pos":{"lat":"Infinity","lon":2.3},"nbPeople":8,"surface":1}',
        '{"id":1,"timestamp":"01/02/24 10:00:00","pos":{"lat":NaN,"lon":2.3},"nbPeople":8,"surface":1}',
    ]
    rows = decoded_by_offset(spark, values)
    assert rows[1].lat is None and rows[1].lon == 2.3 and rows[1].malformed
    assert rows[2].lat is None and rows[2].malformed
    assert rows[3].lat is None and rows[3].malformed


def test_only_a_single_json_object_is_a_report(spark):
    from crowdsense.operators.messages import decode_alert_messages, decode_reports

    good = '{"id":1,"timestamp":"29/03/24 10:00:00","pos":{"lat":48.85,"lon":2.3},"nbPeople":80,"surface":10,"density":8.0}'
    bodies = [good, f"{good} xyz", good * 2, good + "}", good.replace('"', "'"), good.replace("80", '"80"'), f" {good}\n",
              good + ',"x":1', good + ',"report":{"id":5}', good + "],[" + good, good + "," + good]
    rows = [(bytearray(b"1"), bytearray(body.encode()), "reports", 0, i) for i, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    for decode in (decode_reports, decode_alert_messages):
        got = {r.seq: r for r in decode(messages).collect()}
        assert [got[i].malformed for i in range(11)] == [False, True, True, True, True, True, False, True, True, True, True]
        assert [got[i].id for i in range(11)] == [1, None, None, None, None, 1, 1, None, None, None, None]
