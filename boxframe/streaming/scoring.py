"""Streaming inference jobs that run the detector on incoming images and prediction requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from boxframe import paths
from boxframe.jobs.deployment import Endpoint
from boxframe.operators import requests as request_ops
from boxframe.operators.deployments import with_deployment
from boxframe.operators.requests import DEFAULT_POLICY, RequestPolicy
from boxframe.operators.responses import DEFAULT_THRESHOLD, with_summary
from boxframe.operators.scoring import (
    WEIGHTS_COLUMN,
    Detector,
    Scorer,
    to_response_records,
    score_contents,
)
from boxframe.scale.repeats import deduplicate_by_key
from boxframe.scale.tasks import (
    repartition_evenly,
    repartition_if_small,
    deduplicate_within_batches,
)
from boxframe.scale.volume import checkpoint_and_measure
from boxframe.session import checkpoint
from boxframe.sources import files
from boxframe.streaming.tables import AppendTable, UpsertTable, start_foreach_batch


class ArrivalScoring:
    """Scores images arriving under a bucket's `prefix`, writing successes to `results` and failures to `dead_letters`.

    The stored content type is ignored, and there is no size limit. `scorer` may also be a factory function, such as
    `jobs.retraining.deployed_scorer`. It is called for each micro-batch, so new deployments don't require a restart.
    """

    def __init__(
        self,
        output: str,
        scorer: Scorer | Callable[[], Scorer],
        bucket: str,
        prefix: str = "incoming/",
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        self.output = output
        self.scorer = scorer
        self.bucket = bucket
        self.prefix = prefix
        self.threshold = threshold
        self.results = AppendTable(
            paths.join(output, "results"),
            "object_key string, n_detections int, summary string",
        )
        self.dead_letters = AppendTable(
            paths.join(output, "dead_letters"), "object_key string, reason string"
        )

    def start(self, images: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream with the columns `bucket`, `object_key` and either `content` or `location`."""
        incoming = images.filter(
            (col("bucket") == self.bucket) & col("object_key").startswith(self.prefix)
        )
        scoring_input = incoming.select("object_key", files.bytes_column(images))
        return start_foreach_batch(
            scoring_input, self.output, self._handle, every=every
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        scorer = self.scorer if isinstance(self.scorer, Scorer) else self.scorer()
        if "location" in batch_df.columns:
            notifications = checkpoint_and_measure(batch_df)
            images = files.with_content(
                repartition_evenly(
                    notifications.rows, "location", tasks=notifications.file_tasks
                )
            )
        else:
            images = repartition_if_small(batch_df, "object_key")
        scored = checkpoint(score_contents(images, scorer))
        confident_detections = expr(
            "filter(detections, found -> found.confidence >= threshold)"
        )
        predictions = (
            scored.filter("error IS NULL")
            .withColumn("threshold", lit(float(self.threshold)))
            .withColumn(
                "detections", to_response_records(confident_detections, scorer.classes)
            )
        )
        self.results.append(
            with_summary(predictions).select("object_key", "n_detections", "summary"),
            batch_id,
        )
        failed = scored.filter("error IS NOT NULL").selectExpr(
            "object_key", "error AS reason"
        )
        self.dead_letters.append(failed, batch_id)


class RequestScoring:
    """Scores prediction requests and writes each to `results` and `log` exactly once, even if late or redelivered.

    `images_path` points to the stored images that requests may reference. It is reloaded in each micro-batch.
    """

    def __init__(
        self,
        output: str,
        images_path: str,
        scorer: Scorer,
        policy: RequestPolicy = DEFAULT_POLICY,
    ) -> None:
        self.output = output
        self.images = images_path
        self.scorer = scorer
        self.policy = policy
        self.results = AppendTable(
            paths.join(output, "results"),
            "request_id bigint, ts timestamp, source string, content_type string, image_bytes bigint, status int, "
            "error string, n_detections int, "
            "detections array<struct<class_id: int, class_name: string, confidence: double, bbox: array<double>>>, "
            "summary string",
        )
        self.log = AppendTable(
            paths.join(output, "log"),
            "request_id bigint, level string, event string, source string, content_type string, image_bytes bigint, "
            "n_detections int, error string",
            "json",
        )

    def start(
        self,
        requests: DataFrame,
        every: str | None = None,
        watermark_delay: str | None = None,
    ) -> StreamingQuery:
        """Start the query on an `api_requests` stream. Bodies are scored map-side, so only results are shuffled.

        Deduplication state is unbounded unless `watermark_delay` is set (e.g. "7 days"), in which case requests
        delayed by more than that may be dropped.
        """
        scored = deduplicate_within_batches(
            request_ops.score_inline(requests, self.scorer, self.policy), "request_id"
        )
        if watermark_delay:
            scored = scored.withWatermark("ts", watermark_delay)
        return start_foreach_batch(
            scored.dropDuplicates(["request_id", "ts"]),
            self.output,
            self._handle,
            every=every,
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        objects = files.read_stored_objects(batch_df.sparkSession, self.images)
        responses = request_ops.finalize_answers(
            checkpoint(batch_df), objects, self.scorer, self.policy
        )
        results = self.results.append(responses, batch_id)
        self.log.append(request_ops.prediction_log(results), batch_id)


class DeployedModelScoring:
    """Scores prediction requests with the model deployed at request time and writes each to `results` exactly once.

    The `endpoint`'s deployments are reloaded in each micro-batch, so new ones take effect without a restart. Valid
    requests that predate the first deployment fail with status 500. `build_model` builds a detector from weights.
    """

    def __init__(
        self,
        output: str,
        images_path: str,
        endpoint: Endpoint,
        build_model: Callable[[bytes], Detector],
        policy: RequestPolicy = DEFAULT_POLICY,
    ) -> None:
        self.output = output
        self.images = images_path
        self.endpoint = endpoint
        self.policy = policy
        self.scorer = endpoint.scorer(build_model)
        self.results = AppendTable(
            paths.join(output, "results"),
            "request_id bigint, run_id string, weights_md5 string, status int, error string, n_detections int, "
            "summary string",
        )
        # The model is selected inside each micro-batch, so deduplicating upstream would shuffle the request bodies.
        self._answered = UpsertTable(
            paths.join(output, "answered"), "request_id bigint", ("request_id",)
        )

    def start(self, requests: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on an `api_requests` stream."""
        return start_foreach_batch(
            request_ops.filter_prediction_requests(requests),
            self.output,
            self._handle,
            every=every,
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        passthrough_cols = ["run_id", WEIGHTS_COLUMN]
        requests = with_deployment(
            repartition_if_small(batch_df, "request_id"), self.endpoint.deployments()
        )
        scored = request_ops.score_inline(
            requests, self.scorer, self.policy, passthrough_cols, brief=True
        )
        deduped = deduplicate_by_key(scored, "request_id")
        if batch_id:
            processed_ids = self._answered.changes(spark, before=batch_id, only=deduped)
            deduped = checkpoint(deduped.join(processed_ids, "request_id", "left_anti"))
        objects = files.read_stored_objects(spark, self.images)
        responses = request_ops.finalize_answers(
            deduped, objects, self.scorer, self.policy, passthrough_cols, brief=True
        )
        results = responses.select(
            "request_id",
            *passthrough_cols,
            "status",
            "error",
            "n_detections",
            "summary",
        )
        self._answered.merge(
            self.results.append(results, batch_id).select("request_id"), batch_id
        )
