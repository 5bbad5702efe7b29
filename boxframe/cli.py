"""Command-line interface with one subcommand per batch job, plus `query` for named queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from boxframe.jobs import (
    curation,
    evaluation,
    export,
    monitoring,
    preparation,
    publishing,
    retraining,
    scoring,
    sync,
    training,
)
from boxframe.jobs.deployment import Endpoint
from boxframe.jobs.errors import PartialFailure
from boxframe.operators.requests import RequestPolicy
from boxframe.operators.scoring import Scorer
from boxframe.operators.training import TrainingOptions
from boxframe.plans import named_queries
from boxframe.session import build_session
from boxframe.sinks.tables import write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    num_rows = arguments.pop("show")
    try:
        job(build_session(), **arguments).show(num_rows, truncate=80)
    except (FileNotFoundError, FileExistsError, PartialFailure) as error:
        print(f"boxframe: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boxframe", description="Spark jobs for object-detection data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, job: Callable[..., DataFrame], positional: str, **options: type
    ) -> None:
        """Register a job as a subcommand. Omitted options are not passed, so the job's own defaults apply."""
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        for argument in positional.split():
            command.add_argument(
                argument, choices=list(named_queries()) if argument == "name" else None
            )
        for option, arg_type in options.items():
            kwargs = {bool: {"action": "store_true"}, list: {"nargs": "*"}}.get(
                arg_type, {"type": arg_type}
            )
            command.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )

    export_options = {
        "sample_size": int,
        "train_fraction": float,
        "seed": int,
        "classes": list,
        "strict": bool,
    }
    training_options = {"epochs": int, "image_size": int, "learning_rate": float}
    upload_options = {"uploaded_labels": str, "uploaded_images": str}
    policy_options = {
        "allowed_buckets": list,
        "default_threshold": float,
        "max_image_bytes": int,
    }
    add(
        "sync",
        _sync,
        "images labels destination",
        inventory=str,
        report=str,
        force=bool,
        sample_size=int,
    )
    add("catalog", curation.catalog_raw_labels, "labels location", table=str)
    add(
        "curate",
        curation.curate_labels,
        "labels curated",
        metrics=str,
        classes=list,
        id_pattern=str,
    )
    add("export", export.export_training_set, "curated images output", **export_options)
    add("audit", export.audit_training_set, "exports", metrics=str, strict=bool)
    add(
        "prepare",
        preparation.raw_to_training_set,
        "images labels store",
        sample_size=int,
        export_name=str,
    )
    add("train", _train, "exports archive", base_model=str, **training_options)
    add(
        "retrain",
        _retrain,
        "signals images labels store",
        deploy=bool,
        **upload_options,
        **training_options,
    )
    add(
        "publish",
        publishing.publish_run_results,
        "events registry archives output",
        notices=str,
    )
    add("deploy", _deploy, "events registry archives endpoint", weights=str)
    add("detect", _detect, "model images output", decoder=str)
    add("score", _score, "model images output", decoder=str)
    add(
        "answer", _answer, "model requests images output", decoder=str, **policy_options
    )
    add("format", scoring.format_detections, "candidates output")
    add(
        "evaluate",
        evaluation.evaluate_detector,
        "candidates curated output",
        val_only=str,
    )
    add("rollup", monitoring.metric_rollup, "points series")
    add("alarm", monitoring.threshold_alarm, "points notices", threshold=float)
    add("query", _query, "name data_dir", output=str)
    return parser


def _sync(spark: SparkSession, **arguments: object) -> DataFrame:
    """Copy paired images and labels into the raw store, skipping existing files."""
    result = sync.sync_raw_files(spark, **arguments)
    if unlabeled_count := result.unlabeled.count():
        print(
            f"{unlabeled_count} images have no label file and were left out",
            file=sys.stderr,
        )
    return result.totals


def _train(
    spark: SparkSession,
    exports: str,
    archive: str,
    base_model: str | None = None,
    **options: float,
) -> DataFrame:
    """Train the built-in detector on the audited exports and package it as a tar.gz archive."""
    return training.train_detector(
        spark, exports, archive, TrainingOptions(**options), base_model
    )


def _retrain(
    spark: SparkSession,
    signals: str,
    images: str,
    labels: str,
    store: str,
    deploy: bool = False,
    uploaded_labels: str | None = None,
    uploaded_images: str | None = None,
    **options: float,
) -> DataFrame:
    """Process the pending signals in a retraining trigger's request table."""
    requests_df = spark.read.parquet(signals)
    training_options = TrainingOptions(**options)
    uploads = (
        retraining.Uploads(uploaded_labels, uploaded_images)
        if uploaded_labels
        else None
    )
    return retraining.retrain_and_deploy(
        spark,
        requests_df,
        images,
        labels,
        store,
        uploads=uploads,
        deploy=deploy,
        options=training_options,
    )


def _deploy(spark: SparkSession, endpoint: str, **arguments: str) -> DataFrame:
    """Deploy each finished run with weights to the endpoint directory, where running streams pick it up."""
    return Endpoint(spark, endpoint).deploy_runs(**arguments)


def _detect(
    spark: SparkSession,
    model: str,
    images: str,
    output: str,
    decoder: str | None = None,
) -> DataFrame:
    """Score stored images. The model is a trained .tar.gz archive or a loader specified as module:function."""
    return scoring.detect_objects(
        spark, images, output, _build_scorer(spark, model, decoder)
    )


def _score(
    spark: SparkSession,
    model: str,
    images: str,
    output: str,
    decoder: str | None = None,
) -> DataFrame:
    """Score dataset images to produce candidate boxes for `evaluate`. See `detect` for model formats."""
    return scoring.score_datasets(
        spark, images, output, _build_scorer(spark, model, decoder), model
    )


def _answer(
    spark: SparkSession,
    model: str,
    requests: str,
    images: str,
    output: str,
    decoder: str | None = None,
    **policy: object,
) -> DataFrame:
    """Process a table of prediction requests. See `detect` for model formats."""
    scorer = _build_scorer(spark, model, decoder)
    return scoring.process_requests(
        spark, requests, images, output, scorer, RequestPolicy(**policy)
    ).results


def _query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of input tables and optionally write the result as a Parquet table."""
    result_df = named_queries()[name](spark, data_dir)
    return write_table(result_df, output) if output else result_df


def _build_scorer(spark: SparkSession, model: str, decoder: str | None) -> Scorer:
    scorer = (
        training.trained_scorer(spark, model)
        if model.endswith(".tar.gz")
        else Scorer(pkgutil.resolve_name(model))
    )
    return (
        dataclasses.replace(scorer, decoder=pkgutil.resolve_name(decoder))
        if decoder
        else scorer
    )
