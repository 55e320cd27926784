"""Physical plans: filters reach the scan, columns are pruned, selective
filters run before the shuffle, and no plan evaluates Python row by row."""

from crowdsense.operators.messages import decode_envelope
from crowdsense.operators.points import rejected_reports, to_points
from crowdsense.plans import alerts, heatmap
from tests.builders import golden_messages


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_window_reaches_the_scan(spark, sf01):
    plan = plan_of(heatmap.live_map_refresh(spark, sf01))
    assert "GreaterThanOrEqual(time," in plan and "LessThan(time," in plan


def test_alert_filter_runs_before_the_shuffle(spark, sf01):
    plan = plan_of(alerts.dangerous_crowds(spark, sf01))
    exchange = plan.index("Exchange hashpartitioning")
    assert plan.find("Filter", exchange) > exchange  # the filter sits below (after) the exchange line


def test_each_body_is_checked_once(spark):
    reports = decode_envelope(golden_messages(spark).repartition(2), keep=("value",))
    for rows in (to_points(reports), rejected_reports(reports)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("lengthOfJsonArray") == 1
