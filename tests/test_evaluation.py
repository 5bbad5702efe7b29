"""Test non-maximum suppression, box matching and evaluation metrics against brute-force and hand-computed results."""

import functools
import math
import random
import re
from statistics import mean

import numpy as np
import pytest

from boxframe.jobs import evaluation as evaluation_jobs
from boxframe.jobs import scoring as scoring_jobs
from boxframe.operators import calibration
from boxframe.plans import evaluation
from boxframe.plans.inputs import write_curated_table
from boxframe.sources.tables import load, table_path
from tests.brute_force import class_name, group_by, select_columns
from tests.odd_rows import make_candidate
from tests.support import (
    assert_same_rows,
    read_json_lines,
    make_label_file,
    make_label_line,
    collect_rows,
    read_text_lines,
    values,
)

IOU_PERCENTS = range(50, 100, 5)


def metrics_at_confidence(row, threshold):
    tp_flags = [
        match["taken"] is not None
        for match in row["matches"]
        if match["confidence"] >= threshold
    ]
    counts = {"tp": sum(tp_flags), "fp": len(tp_flags) - sum(tp_flags)}
    rates = {
        "precision": sum(tp_flags) / max(len(tp_flags), 1),
        "recall": sum(tp_flags) / row["n_truth"],
    }
    return {**select_columns(row, "model", "class_name", "n_truth"), **counts, **rates}


def with_class_rollup(rows, sum_columns, mean_columns):
    return rows + [
        {"model": model, "class_name": "all"}
        | {name: sum(row[name] for row in class_rows) for name in sum_columns}
        | {name: mean(row[name] for row in class_rows) for name in mean_columns}
        for (model,), class_rows in group_by(rows, "model").items()
    ]


def generate_crowded_scenes(seed):
    """Generate boxes on a coarse grid so IoU and confidence ties are common, with half of them in one image."""
    rng = random.Random(seed)

    def random_box():
        x, y = rng.randrange(-4, 8), rng.randrange(3)
        return (
            x,
            y,
            x + rng.choice([-1, 0, 6, 7, 8, 10, 16]),
            y + rng.choice([7, 8, 10]),
        )

    image_ids = ["000001"] * 6 + [f"00000{n}" for n in range(2, 8)]
    candidates = [
        make_candidate(
            pos,
            random_box(),
            rng.randrange(2, 11) / 10,
            image_id=rng.choice(image_ids),
            class_id=rng.choice([0, 0, 3]),
            model=rng.choice(["small", "large"]),
        )
        for pos in range(420)
    ]
    labels = [
        make_label_file(
            f"{index}_{image_id}.txt",
            "\n".join(
                make_label_line(rng.choice(["Car", "Van"]), random_box())
                for _ in range(7)
            ),
        )
        for index, image_id in enumerate(image_ids)
    ]
    return {"candidate_boxes": candidates + candidates[:1] * 150, "label_files": labels}


def test_writes_response_document_for_every_image(spark, tables, tmp_path):
    boxes = [
        make_candidate(0, (10.125, 10.375, 20, 30), class_id=7),
        make_candidate(0, (1, 1, 2, 2), 0.1, image_id="000002"),
    ]
    scoring_jobs.format_detections(
        spark,
        table_path(tables(candidate_boxes=boxes), "candidate_boxes"),
        str(tmp_path),
    )
    assert {
        document["image_id"]: document["detections"]
        for document in read_json_lines(tmp_path)
    } == {
        "000001": [
            {
                "class_id": 7,
                "class_name": "7",
                "confidence": 0.9,
                "bbox": [10.12, 10.38, 20, 30],
            }
        ],
        "000002": [],
    }


def test_short_and_partitioned_pr_curves_agree_on_ties_duplicates_and_nulls(
    spark, tables, as_if_large
):
    first_box = (0, 0, 10, 10)
    second_box = (50, 50, 60, 60)
    unmatched_box = (20, 20, 30, 30)
    valid_candidates = [
        make_candidate(0, first_box, 0.9),
        make_candidate(1, second_box, 0.7),
        make_candidate(2, unmatched_box, 0.7),
    ]
    null_candidates = [
        make_candidate(3, unmatched_box) | {column: None}
        for column in ("class_id", "confidence", "x1")
    ]
    short_datasets = [f"short {index}" for index in range(8)]
    image_keys = [
        *[(dataset, "000000") for dataset in short_datasets],
        *[("long", f"{index:06}") for index in range(40)],
    ]
    label_text = f"{make_label_line(box=first_box)}\n{make_label_line(box=second_box)}"
    input_dir = tables(
        label_files=[
            make_label_file(f"{image_id}.txt", label_text, dataset)
            for dataset, image_id in [*image_keys, ("town", "000001")]
        ],
        candidate_boxes=[
            *(
                box | {"dataset": dataset, "image_id": image_id}
                for dataset, image_id in image_keys
                for box in 2 * valid_candidates
            ),
            *null_candidates,
        ],
    )
    average_precision = (51 + 50 * 2 / 3) / 101
    common_fields = {
        "model": "small",
        "precision": 2 / 3,
        "recall": 1.0,
        "map50": average_precision,
        "map50_95": average_precision,
    }
    expected = [
        *[
            {"dataset": dataset, "n_truth": 2, "n_detections": 3, **common_fields}
            for dataset in short_datasets
        ],
        {"dataset": "long", "n_truth": 80, "n_detections": 120, **common_fields},
        {
            "dataset": "town",
            "n_truth": 2,
            "n_detections": 0,
            **dict.fromkeys(common_fields, 0.0),
            "model": "small",
        },
    ]
    assert_same_rows(evaluation.evaluate_detector(spark, input_dir), expected)


def test_metrics_with_false_positive_ranked_between_true_positives(
    spark, tables, tmp_path
):
    first_box = (0, 0, 10, 10)
    second_box = (50, 50, 60, 60)
    input_dir = tables(
        label_files=[
            make_label_file(
                "000001.txt",
                f"{make_label_line(box=first_box)}\n{make_label_line(box=second_box)}",
            )
        ],
        candidate_boxes=[
            make_candidate(0, first_box, 0.9),
            make_candidate(1, (20, 20, 30, 30), 0.8),
            make_candidate(2, second_box, 0.7),
        ],
    )
    curated_path = write_curated_table(spark, input_dir)
    evaluation_jobs.evaluate_detector(
        spark, table_path(input_dir, "candidate_boxes"), curated_path, str(tmp_path)
    )
    expected_metrics = [
        "precision=0.666667",
        "recall=1.000000",
        "mAP50=0.834983",
        "mAP50-95=0.834983",
    ]
    assert read_text_lines(tmp_path) == [
        "model=small",
        "dataset=town",
        *expected_metrics,
    ]


def log_loss(confidence, is_hit, intercept, slope):
    return np.logaddexp(
        0, np.where(is_hit, -1, 1) * (intercept + slope * confidence)
    ).mean()


def min_log_loss(confidence, is_hit):
    """Return the lowest log loss reached by fitting a logistic regression with full-batch Newton's method."""
    features = np.column_stack([np.ones(len(is_hit)), confidence - confidence.mean()])
    weights = np.zeros(2)
    best_loss = math.inf
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        weights += (
            np.linalg.pinv(features.T * (probs * (1 - probs)) @ features)
            @ features.T
            @ (is_hit - probs)
        )
        best_loss = min(best_loss, log_loss(features[:, 1], is_hit, *weights))
    return best_loss


def assert_calibrated(fits, outcomes):
    by_model = group_by(outcomes, "model")
    assert {fit["model"] for fit in fits} == {
        model
        for (model,), rows in by_model.items()
        if len(group_by(rows, "is_hit")) == 2
    }
    for fit in fits:
        confidence, is_hit = (
            np.array([row[name] for row in by_model[(fit["model"],)]])
            for name in ("confidence", "is_hit")
        )
        assert (fit["n_detections"], fit["n_hits"]) == (len(is_hit), is_hit.sum())
        assert fit["log_loss"] == pytest.approx(
            log_loss(confidence, is_hit, fit["intercept"], fit["slope"]), abs=1e-9
        )
        assert fit["log_loss"] <= min_log_loss(confidence, is_hit) + 2e-4


def test_calibration_of_degenerate_models(spark):
    single_bin_samples = [(0.5 + n * 1e-7, n > 20 or n == 15) for n in range(40)]
    samples = {
        "separable": [(0.3, False), (0.4, False), (0.41, True), (0.9, True)],
        "backwards": [(0.3, True), (0.5, False), (0.6, True), (0.9, False)],
        "one confidence": [(0.7, True)] * 3 + [(0.7, False)] * 7,
        "decided within one bin": [(0.25, False), *single_bin_samples, (1.0, True)],
        "always right": [(0.5, True), (0.6, True)],
    }
    outcomes = [
        {"model": model, "confidence": c, "is_hit": is_hit}
        for model, rows in samples.items()
        for c, is_hit in rows
    ]
    assert_calibrated(
        collect_rows(calibration.calibrate_confidence(spark.createDataFrame(outcomes))),
        outcomes,
    )
