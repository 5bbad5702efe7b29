"""Test alarms, metric rollups and retention against hand-computed results."""

from datetime import datetime

import pytest

from boxframe.jobs import monitoring as monitoring_jobs
from boxframe.operators.retention import RetentionRule, retention_plan
from boxframe.plans import monitoring
from boxframe.sources.tables import load, table_path
from tests.brute_force import group_by
from tests.odd_rows import make_metric_point
from tests.support import (
    assert_near_quantile,
    timestamp_at,
    collect_rows,
    sql_rows,
    make_stored_object,
    values,
)


def test_alarm_clears_on_missing_data_and_notifies_once_per_transition(
    spark, tables, tmp_path
):
    points_path = table_path(
        tables(
            metric_points=[
                make_metric_point(0, 0),
                make_metric_point(300, 1),
                make_metric_point(600, 2),
                make_metric_point(1200, 0),
            ]
        ),
        "metric_points",
    )
    for _ in range(2):
        monitoring_jobs.threshold_alarm(spark, points_path, str(tmp_path / "notices"))
    notifications_df = spark.read.parquet(str(tmp_path / "notices"))
    assert values(notifications_df, "period_start", "state", "errors") == [
        (timestamp_at(300), "ALARM", 1),
        (timestamp_at(900), "OK", 0),
    ]


def test_idle_alarm_requires_six_full_hours(spark, tables):
    invocations = [
        make_metric_point(seconds, 1, "Invocations")
        for seconds in (0, 6 * 3600, 12 * 3600 + 300)
    ]
    idle_df = monitoring.idle_alarm(
        spark,
        tables(
            metric_points=[
                *invocations,
                make_metric_point(18 * 3600 + 300, None, "Other"),
            ]
        ),
    )
    assert values(idle_df, "idle_start", "idle_end", "ongoing") == [
        (timestamp_at(hours=6, minutes=5), timestamp_at(hours=12, minutes=5), False),
        (timestamp_at(hours=12, minutes=10), timestamp_at(hours=18, minutes=10), True),
    ]


def test_rollup_upserts_by_period(spark, tables, tmp_path):
    def run_rollup(*samples):
        points = [
            make_metric_point(seconds, value, "Count", resource=None)
            for seconds, value in samples
        ]
        monitoring_jobs.metric_rollup(
            spark,
            table_path(tables(metric_points=points), "metric_points"),
            str(tmp_path / "series"),
        )

    run_rollup((0, 1), (300, 2), (86_400, 3))
    run_rollup((300, 2), (301, 5), (600, 4))
    series_df = spark.read.parquet(str(tmp_path / "series"))
    assert values(series_df, "period_start", "value") == [
        (timestamp_at(0), 1),
        (timestamp_at(300), 7),
        (timestamp_at(600), 4),
        (timestamp_at(86_400), 3),
    ]


def test_latency_percentiles(spark, data_dir):
    latency_points = [
        row
        for row in sql_rows(data_dir, "finite_points")
        if row["metric"] in ("ModelLatency", "Latency", "Duration")
    ]
    values_by_series = {
        key: sorted(row["value"] for row in rows)
        for key, rows in group_by(
            latency_points, "namespace", "metric", "resource"
        ).items()
    }
    estimates = group_by(
        collect_rows(monitoring.latency_percentiles(spark, data_dir)),
        "namespace",
        "metric",
        "resource",
    )
    assert estimates.keys() == values_by_series.keys()
    for key, (row,) in estimates.items():
        assert row["n_points"] == len(values_by_series[key])
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert_near_quantile(row[column], values_by_series[key], quantile, 0.001)


def test_retention_rules_and_reference_time_are_configurable(spark, tables):
    objects_df = load(
        spark,
        tables(store_objects=[make_stored_object("a", "tmp"), make_stored_object("b")]),
        "store_objects",
    )
    plan_df = retention_plan(
        objects_df,
        timestamp_at(days=1),
        [RetentionRule("tmp", 3, "expire"), RetentionRule("tmp", 2, "warn")],
    )
    assert values(plan_df, "object_key", "age_days", "action") == [
        ("a", 2, "warn"),
        ("b", 2, "keep"),
    ]
    with pytest.raises(ValueError, match="time zone"):
        retention_plan(objects_df, datetime(2025, 1, 1))
