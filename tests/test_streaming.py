"""Streaming jobs match batch results across micro-batches, restarts and crashes, regardless of arrival order."""

import random

import pytest
from boxframe.plans import serving
from boxframe.sources.files import stream_bucket
from boxframe.sources.tables import table_path
from boxframe.streaming.labels import LabelAcceptance
from boxframe.streaming.monitoring import MetricRollup, ThresholdAlarm
from boxframe.streaming.scoring import ArrivalScoring, RequestScoring
from boxframe.streaming.tables import AppendTable, UpsertTable
from boxframe.streaming.usage import QuotaCounters, RequestLatency
from tests.odd_rows import make_patch_image, make_metric_point, make_request
from tests.support import (
    FileStreamFeed,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    collect_rows,
    read_table_rows,
    values,
    write_folder,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_shuffled_rows(data_dir, table_name):
    rows = read_table_rows(data_dir, table_name)
    return random.Random(table_name).sample(rows, len(rows))


def test_label_acceptance(spark, sample_dir, output, replay):
    job = LabelAcceptance(output, table_path(sample_dir, "store_objects"))
    replay(job.start, label_arrivals=read_shuffled_rows(sample_dir, "label_arrivals"))
    assert_matches_sql(job.notices.read(spark), sample_dir, "accept_label_arrivals")


def test_arrival_scoring(spark, sample_dir, output, replay):
    job = ArrivalScoring(output, serving.STUB_SCORER, serving.INBOX_BUCKET)
    replay(job.start, inbox_images=read_shuffled_rows(sample_dir, "inbox_images"))
    expected = serving.score_arrivals_stream(spark, sample_dir)
    assert_same_rows(
        job.results.read(spark),
        collect_rows(expected.filter("outcome = 'scored'").drop("outcome")),
    )
    expected_dead_letters = expected.filter("outcome = 'dead_letter'").selectExpr(
        "object_key", "'unreadable' AS reason"
    )
    assert_same_rows(job.dead_letters.read(spark), collect_rows(expected_dead_letters))


def test_arrival_scoring_from_image_files(spark, tmp_path, output):
    job = ArrivalScoring(output, serving.STUB_SCORER, "frames 1")
    for contents in (
        {"incoming/a b%20+.png": make_patch_image((0, 255, 1))},
        {
            "incoming/junk.png": b"junk",
            "incoming/empty.png": b"",
            "incoming/_b.png": make_patch_image(),
            "other/c.png": b"c",
        },
    ):
        folder = write_folder(tmp_path / "frames 1", contents)
        job.start(
            stream_bucket(spark, folder, str(tmp_path / "notices"))
        ).awaitTermination()
    assert values(job.results.read(spark), "*") == [
        ("incoming/_b.png", 0, "Detectados: 0 objetos con confianza >0.7"),
        ("incoming/a b%20+.png", 1, "Detectados: 1 Car con confianza >0.7"),
    ]
    dead_letters = values(job.dead_letters.read(spark), "*")
    assert dead_letters == [
        ("incoming/empty.png", "unreadable"),
        ("incoming/junk.png", "unreadable"),
    ]


def test_request_scoring(spark, sample_dir, output, replay):
    job = RequestScoring(
        output,
        table_path(sample_dir, "inbox_images"),
        serving.STUB_SCORER,
        serving.POLICY,
    )
    replay(job.start, api_requests=read_shuffled_rows(sample_dir, "api_requests"))
    expected = serving.answer_requests(spark, sample_dir).drop("detections")
    assert_same_rows(
        job.results.read(spark).select(*expected.columns), collect_rows(expected)
    )
    assert_same_rows(
        job.log.read(spark), collect_rows(serving.prediction_log(spark, sample_dir))
    )


def test_quota_counters(spark, sample_dir, output, replay):
    job = QuotaCounters(output)
    replay(job.start, api_requests=read_shuffled_rows(sample_dir, "api_requests"))
    assert_matches_sql(job.usage.read(spark), sample_dir, "quota_counters_stream")


def test_watermark_bounds_deduplication_state(spark, tmp_path, output):
    feed = FileStreamFeed(spark, tmp_path, "api_requests")
    job = QuotaCounters(output)
    feed.deliver([make_request(day, seconds=day * 86_400) for day in range(10)] * 2)
    query = job.start(feed.stream.withWatermark("ts", "36 hours"))
    query.awaitTermination()
    assert {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }["dedupe"] == 2
    assert values(job.usage.read(spark), "used") == [(10,)]


def test_request_latency(spark, sample_dir, output, replay):
    job = RequestLatency(output)
    replay(
        job.start,
        **{
            name: read_shuffled_rows(sample_dir, name)
            for name in ("api_requests", "model_responses")
        },
    )
    assert_matches_sql(job.latency.read(spark), sample_dir, "request_latency_stream")


def test_metric_rollup(spark, sample_dir, output, replay):
    job = MetricRollup(output)
    replay(job.start, metric_points=read_shuffled_rows(sample_dir, "metric_points"))
    assert_matches_sql(job.series.read(spark), sample_dir, "metric_rollup")


def test_running_stream_compacts_output_table(spark, sample_dir, tmp_path, output):
    feed = FileStreamFeed(spark, tmp_path, "metric_points", files_per_batch=1)
    job = MetricRollup(output)
    points = read_shuffled_rows(sample_dir, "metric_points")
    for batch_index in range(9):
        feed.deliver(points[batch_index::9])
    job.start(feed.stream).awaitTermination()
    series = job.series.read(spark)
    assert {file.split("/")[-2] for file in series.inputFiles()} == {
        "batch_id=7",
        "batch_id=8",
    }
    assert_matches_sql(series, sample_dir, "metric_rollup")


def test_threshold_alarm(spark, sample_dir, output, replay):
    job = ThresholdAlarm(output)
    replay(job.start, metric_points=read_shuffled_rows(sample_dir, "metric_points"))
    assert_matches_sql(job.history.read(spark), sample_dir, "threshold_alarm")


@pytest.mark.parametrize("watermark", [None, "1 day"])
def test_alarm_clears_on_missing_data_and_late_data_updates_transitions(
    spark, tmp_path, output, watermark
):
    feed = FileStreamFeed(spark, tmp_path, "metric_points")
    job = ThresholdAlarm(output)

    def process_and_read_history(*points):
        feed.deliver(points)
        job.start(
            feed.stream.withWatermark("ts", watermark) if watermark else feed.stream
        ).awaitTermination()
        return values(job.history.read(spark), "period_start", "state")

    assert process_and_read_history(make_metric_point(300, 1)) == [
        (timestamp_at(300), "ALARM")
    ]
    assert process_and_read_history(make_metric_point(0, 2)) == [
        (timestamp_at(0), "ALARM")
    ]
    assert process_and_read_history(make_metric_point(3000, None, "Other")) == [
        (timestamp_at(0), "ALARM"),
        (timestamp_at(600), "OK"),
    ]
    assert process_and_read_history(make_metric_point(600, 1)) == [
        (timestamp_at(0), "ALARM"),
        (timestamp_at(900), "OK"),
    ]


def test_upsert_table_matches_reference_dict_across_compactions(spark, output):
    table = UpsertTable(output, "key int, value int", ("key",), fan_in=2)
    rng = random.Random(1)
    keys = [None, *range(6)]
    snapshots = [{key: [0] for key in keys}]
    table.initialize(spark.createDataFrame([(key, 0) for key in keys], table.schema))
    for batch_id in range(9):
        changes = {key: [batch_id] * rng.randrange(3) for key in rng.sample(keys, 2)}
        rows = [
            (key, value, value is None)
            for key, new_values in changes.items()
            for value in new_values or [None]
        ]
        table.merge(
            spark.createDataFrame(rows, f"{table.schema}, removed boolean"), batch_id
        )
        snapshots.append(snapshots[-1] | changes)
    for before_batch_id, snapshot in enumerate(snapshots):
        assert_same_rows(
            table.read(spark, before_batch_id),
            [{"key": key, "value": value} for key in keys for value in snapshot[key]],
        )
    assert (
        len({file.rpartition("/")[0] for file in table.changes(spark).inputFiles()})
        == 2
    )


def test_append_table_hides_and_rewrites_only_uncommitted_batches(spark, tmp_path):
    table = AppendTable(str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    writer_without_marker = spark.range(5, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{tmp_path}/batch_id=1")
    assert values(table.read(spark), "id") == [(0,), (1,)]
    for batch_id in range(2):
        table.append(spark.range(7, 8), batch_id)
    assert values(table.read(spark), "id") == [(0,), (1,), (7,)]
