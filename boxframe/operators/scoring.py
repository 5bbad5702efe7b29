"""Decode images and run object detection on them.

Decoding and inference run in the task that reads the bytes. Pixels stay in the Python worker, and only detections
are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import logging
import uuid
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    posexplode,
    rint,
    struct,
    when,
)

from boxframe.functions.classes import CLASS_NAMES, decode_class
from boxframe.models.png import decode_strips
from boxframe.operators.labels import CORNERS
from boxframe.scale.tasks import map_file_batches, map_files

logger = logging.getLogger(__name__)

DEFAULT_IMAGE_TYPE = "image/png"
MIN_CONFIDENCE = 0.25
DETECTIONS_TYPE = "array<struct<class_id: int, confidence: double, x1: double, y1: double, x2: double, y2: double>>"

# Optional column that selects the model used to score each row.
WEIGHTS_COLUMN = "weights_md5"

_IMAGE_CACHE_SIZE = 1_024
_MODEL_CACHE_SIZE = 4

Result = TypeVar("Result")

# Decodes file bytes into a height x width x 3 array of RGB bytes. Raises an exception on unreadable input.
Decoder = Callable[[bytes], np.ndarray]

# Maps an RGB array to one row per object: class id, confidence, x1, y1, x2, y2. Inference is batched if the detector
# also implements `predict_batch`, which takes a list of images and returns one such result per image.
Detector = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Scorer:
    """A model loader and its inference settings.

    Attributes:
        load_model: Builds the detector. Called once per Python worker; an exception fails the job. If the input
            has `WEIGHTS_COLUMN`, that column's value is passed as the argument.
        decoder: Fallback for images that the built-in PNG decoder can't read, such as JPEG.
        min_confidence: Detections below this value are dropped, regardless of the request's threshold.
        classes: Class names, indexed by the detector's class ids.
        batch_bytes: A batch is flushed once its decoded images reach this size.
        identity: Cache key that is stable across pickling, so a worker can reuse its loaded model in later tasks.
    """

    load_model: Callable[..., Detector] = field(compare=False)
    decoder: Decoder | None = field(default=None, compare=False)
    min_confidence: float = MIN_CONFIDENCE
    classes: tuple[str, ...] = field(default=CLASS_NAMES, compare=False)
    batch_bytes: int = field(default=32 << 20, compare=False)
    identity: Hashable = field(default_factory=uuid.uuid4, repr=False)


def image_type(content_type: Column | str) -> Column:
    """Return the content type, defaulting to PNG when it is null or empty."""
    return coalesce(nullif(content_type, lit("")), lit(DEFAULT_IMAGE_TYPE))


def is_decodable(content_type: Column) -> Column:
    """Check whether to attempt decoding this content type. The image format is detected from the bytes alone."""
    return content_type.startswith("image/") | (
        content_type == "application/octet-stream"
    )


def decode_images(
    images: DataFrame, decoder: Decoder | None = None, keep_pixels: bool = False
) -> DataFrame:
    """Replace `content` with `img_w`, `img_h` and the pixel checksum `rgb_md5`, or with an `error`.

    Possible errors are "unsupported_type" and "unreadable". `keep_pixels` adds the row-major RGB bytes as `rgb`.
    """

    def summarize_pixels(strips: Iterable[np.ndarray]) -> dict:
        md5 = hashlib.md5(usedforsecurity=False)
        height = 0
        retained_strips = []
        for strip in map(np.ascontiguousarray, strips):
            md5.update(strip)
            height += len(strip)
            if keep_pixels:
                retained_strips.append(strip)
        return {
            "img_w": strip.shape[1],
            "img_h": height,
            "rgb_md5": md5.hexdigest(),
            "rgb": b"".join(retained_strips),
        }

    def decode_image(content: bytes | None) -> dict:
        return _decode(content, decoder, summarize_pixels) or {"error": "unreadable"}

    fields = "img_w int, img_h int, rgb_md5 string, error string" + (
        ", rgb binary" if keep_pixels else ""
    )
    return _apply_if_supported(
        images, lambda df: map_files(df, ["content"], fields, decode_image)
    )


def score_contents(images: DataFrame, scorer: Scorer) -> DataFrame:
    """Replace `content` with its `detections`, sorted by descending confidence, or with an `error`.

    Possible errors are "unreadable" (including null content), "model_failed", and "no_model" (null or empty
    `WEIGHTS_COLUMN`). Each task caches recent results to avoid repeating inference on duplicate images.
    """
    cache: dict[tuple, dict] = {}

    def score_batch(contents: list[bytes | None], model_args: list[list]) -> list[dict]:
        if len(cache) >= _IMAGE_CACHE_SIZE:
            cache.clear()
        digests = [
            content and hashlib.blake2b(content).digest() for content in contents
        ]
        keys = list(zip(map(tuple, model_args), digests))
        misses_by_model = {}
        for key, content in zip(keys, contents):
            if key not in cache:
                misses_by_model.setdefault(key[0], {})[key] = content
        for arguments, misses in misses_by_model.items():
            cache.update(_score(misses, scorer, arguments))
        return [cache[key] for key in keys]

    inputs = images.withColumn(
        "_model", array(*{WEIGHTS_COLUMN} & set(images.columns)).cast("array<string>")
    )
    return map_file_batches(
        inputs,
        ["content", "_model"],
        f"detections {DETECTIONS_TYPE}, error string",
        score_batch,
    )


def detect_objects(images: DataFrame, scorer: Scorer) -> DataFrame:
    """Score stored images, marking rows with a non-image `content_type` as "unsupported_type"."""
    return _apply_if_supported(images, lambda df: score_contents(df, scorer))


def explode_detections(
    scored: DataFrame, keys: list[str], classes: tuple[str, ...] = CLASS_NAMES
) -> DataFrame:
    """Explode `detections` into one row per detection, with a zero-based `pos` and the class name."""
    exploded = scored.select(
        *keys, posexplode("detections").alias("pos", "found")
    ).select(*keys, "pos", "found.*")
    class_name = decode_class(col("class_id"), classes).alias("class_name")
    return exploded.select(*keys, "pos", "class_id", class_name, "confidence", *CORNERS)


def round_corner(corner: Column) -> Column:
    """Round a pixel coordinate to the two decimals used in responses, with half-even rounding."""
    return rint(corner.cast("double") * 100) / 100


def drop_boxes(scored: DataFrame) -> DataFrame:
    """Drop box coordinates from `detections`, since counts and summaries only need class and confidence."""
    return scored.withColumn(
        "detections",
        F.transform("detections", lambda detection: detection.dropFields(*CORNERS)),
    )


def to_response_records(
    detections: Column, classes: tuple[str, ...] = CLASS_NAMES, boxes: bool = True
) -> Column:
    """Format detections as response records: class_id, class_name, confidence and, if `boxes`, a rounded bbox."""

    def to_record(detection: Column) -> Column:
        fields = [
            detection["class_id"].alias("class_id"),
            decode_class(detection["class_id"], classes).alias("class_name"),
            detection["confidence"].alias("confidence"),
        ]
        if boxes:
            fields.append(
                array(*[round_corner(detection[corner]) for corner in CORNERS]).alias(
                    "bbox"
                )
            )
        return struct(*fields)

    return F.transform(detections, to_record)


def _apply_if_supported(
    images: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with `content` set to null for unsupported types, and mark those rows "unsupported_type"."""
    is_supported = is_decodable(image_type("content_type"))
    transformed = transform(
        images.withColumn("content", when(is_supported, col("content")))
    )
    return transformed.withColumn(
        "error", when(is_supported, col("error")).otherwise("unsupported_type")
    )


def _score(
    contents: dict[tuple, bytes | None], scorer: Scorer, arguments: tuple
) -> dict[tuple, dict]:
    """Decode the images for one model and run inference in size-limited batches."""
    if not all(arguments):
        return dict.fromkeys(contents, {"error": "no_model"})
    model = _load_cached_model(scorer, *arguments)
    results = dict.fromkeys(contents, {"error": "unreadable"})
    flush_threshold = scorer.batch_bytes if hasattr(model, "predict_batch") else 0
    batch, buffered_bytes = {}, 0
    for key, content in contents.items():
        pixels = _decode(content, scorer.decoder, _concat_strips)
        if pixels is not None:
            batch[key], buffered_bytes = pixels, buffered_bytes + pixels.nbytes
        if batch and (
            buffered_bytes >= flush_threshold or key == next(reversed(contents))
        ):
            results.update(
                zip(batch, _predict(model, list(batch.values()), scorer.min_confidence))
            )
            batch, buffered_bytes = {}, 0
    return results


def _predict(
    model: Detector, images: list[np.ndarray], min_confidence: float
) -> list[dict]:
    """Run inference on a batch. On failure, retry each image individually to isolate the failing ones."""

    def postprocess(output: np.ndarray) -> dict:
        rows = np.asarray(output, dtype=np.float64).reshape(-1, 6).tolist()
        detections = [
            (int(row[0]), *row[1:]) for row in rows if row[1] >= min_confidence
        ]
        return {"detections": sorted(detections, key=lambda detection: -detection[1])}

    try:
        outputs = (
            model.predict_batch(images)
            if hasattr(model, "predict_batch")
            else map(model, images)
        )
        return [postprocess(output) for output, _ in zip(outputs, images, strict=True)]
    except MemoryError:
        raise
    except Exception:
        if len(images) > 1:
            return [
                result
                for image in images
                for result in _predict(model, [image], min_confidence)
            ]
        logger.exception("The model failed on an image")
        return [{"error": "model_failed"}]


@functools.lru_cache(maxsize=_MODEL_CACHE_SIZE)
def _load_cached_model(scorer: Scorer, *arguments: str) -> Detector:
    return scorer.load_model(*arguments)


def _concat_strips(strips: Iterable[np.ndarray]) -> np.ndarray:
    first, *rest = strips
    return np.concatenate([first, *rest]) if rest else first


def _decode(
    content: bytes | None,
    fallback: Decoder | None,
    process_strips: Callable[[Iterable[np.ndarray]], Result],
) -> Result | None:
    """Decode an image into row strips and apply `process_strips`, or return None if it is unreadable.

    A MemoryError doesn't mean that the image is invalid, so it propagates and fails the task.
    """
    decoders = (
        [decode_strips, lambda data: [fallback(data)]] if fallback else [decode_strips]
    )
    for decoder in decoders if content else ():
        try:
            return process_strips(decoder(content))
        except MemoryError:
            raise
        except Exception as error:
            logger.debug("An image was rejected: %s", error)
    return None
