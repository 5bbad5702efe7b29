"""Brute-force reference implementations of queries that SQL can't express. They share no code with the library."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import re
import struct
import tarfile
import zlib
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from fractions import Fraction

CLASSES = ["Car", "Pedestrian", "Cyclist", "Van", "Truck"]
CORNERS = ("x1", "y1", "x2", "y2")


def group_by(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def deduplicate(rows: Iterable[dict], *keys: str) -> list[dict]:
    return [group[0] for group in group_by(rows, *keys).values()]


def select_columns(row: dict, *columns: str) -> dict:
    return {name: row.get(name) for name in columns}


def class_name(class_id: int) -> str:
    return CLASSES[class_id] if 0 <= class_id < len(CLASSES) else str(class_id)


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def is_finite(row: dict, *columns: str) -> bool:
    return all(row[name] is not None and math.isfinite(row[name]) for name in columns)


def iou(a: dict, b: dict) -> float:
    width = min(a["x2"], b["x2"]) - max(a["x1"], b["x1"])
    height = min(a["y2"], b["y2"]) - max(a["y1"], b["y1"])
    if width <= 0 or height <= 0:
        return 0.0
    areas = [(box["x2"] - box["x1"]) * (box["y2"] - box["y1"]) for box in (a, b)]
    return width * height / (areas[0] + areas[1] - width * height)


def sort_by_confidence(detections: Iterable[dict]) -> list[dict]:
    return sorted(detections, key=lambda row: (-row["confidence"], row["pos"]))


def non_max_suppression(candidates: list[dict]) -> list[dict]:
    deduped = deduplicate(candidates, "model", "dataset", "image_id", "pos")
    valid_candidates = [
        row
        for row in deduped
        if is_finite(row, "confidence", *CORNERS) and row["confidence"] >= 0.25
    ]
    detections = []
    for group in group_by(
        valid_candidates, "model", "dataset", "image_id", "class_id"
    ).values():
        selected = []
        for row in sort_by_confidence(group):
            if all(iou(row, other) <= 0.7 for other in selected):
                selected.append(row)
        detections += selected
    return detections


def ground_truth_boxes(curated: list[dict]) -> list[dict]:
    boxes = [
        {**row, "class_id": CLASSES.index(row["class_name"])}
        for row in curated
        if is_finite(row, *CORNERS)
    ]
    return sorted(boxes, key=lambda row: (row["file_name"], row["line_no"]))


def match(
    detections: list[dict],
    ground_truth: list[dict],
    min_iou_pct: int,
    ignore_class: bool = False,
) -> list[dict]:
    """Greedily match detections to ground-truth boxes, setting `taken` to the matched box or None."""
    group_keys = (
        ("dataset", "image_id") if ignore_class else ("dataset", "image_id", "class_id")
    )
    boxes_by_key = group_by(ground_truth, *group_keys)
    matches = []
    for (_, *key), group in group_by(detections, "model", *group_keys).items():
        unmatched_boxes = list(boxes_by_key[tuple(key)])
        for row in sort_by_confidence(group):
            best_match = max(
                unmatched_boxes, key=lambda box: iou(row, box), default=None
            )
            if best_match is not None and iou(row, best_match) >= min_iou_pct / 100:
                unmatched_boxes = [
                    box for box in unmatched_boxes if box is not best_match
                ]
                matches.append({**row, "taken": best_match})
            else:
                matches.append({**row, "taken": None})
    return matches


def average_precision(matches: list[dict], n_truth: int) -> float:
    pr_curve, n_detections, true_positives = [], 0, 0
    for _, tied_matches in sorted(
        group_by(matches, "confidence").items(), reverse=True
    ):
        n_detections += len(tied_matches)
        true_positives += sum(row["taken"] is not None for row in tied_matches)
        pr_curve.append((true_positives, true_positives / n_detections))
    return (
        sum(
            max((p for tp, p in pr_curve if 100 * tp >= k * n_truth), default=0)
            for k in range(101)
        )
        / 101
    )


def simulate_throttling(
    timestamps: list[datetime], rate: int = 2, burst: int = 5
) -> list[bool]:
    tokens, throttled = Fraction(burst), []
    for previous, now in zip(timestamps[:1] + timestamps, timestamps):
        tokens = min(
            burst,
            tokens
            + Fraction(rate * ((now - previous) // timedelta(microseconds=1)), 10**6),
        )
        throttled.append(tokens < 1)
        tokens -= tokens >= 1
    return throttled


def simulate_retrain_trigger(
    accepted: list[dict], min_labels: int = 500, cooldown: timedelta = timedelta(days=3)
) -> list[dict]:
    decisions = []
    for events in group_by(accepted, "dataset").values():
        count = 0
        last_fired_at = datetime(1970, 1, 1, tzinfo=UTC)
        cycle = 1
        for seq, row in enumerate(
            sorted(events, key=lambda row: (row["received_at"], row["event_id"])),
            start=1,
        ):
            count = count + 1
            now = row["received_at"].astimezone(UTC)
            fired = count >= min_labels and now - last_fired_at >= cooldown
            name = f"retrain-{now:%Y%m%dT%H%M%SZ}" if fired else None
            decisions.append(
                {
                    **row,
                    "seq": seq,
                    "new_images": count,
                    "fired": fired,
                    "execution_name": name,
                    "cycle": cycle,
                }
            )
            if fired:
                count, last_fired_at, cycle = 0, now, cycle + 1
    return decisions


def decode(content: bytes) -> list[list[tuple[int, int, int]]] | None:
    """Decode a PNG byte by byte into rows of RGB pixels, or return None if it is corrupt."""
    try:
        chunks, offset = defaultdict(bytes), 8
        while offset + 8 <= len(content) and b"IEND" not in chunks:
            length, chunk_type = struct.unpack_from(">I4s", content, offset)
            chunks[chunk_type] += content[offset + 8 : offset + 8 + length]
            offset += length + 12
        width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
        data = io.BytesIO(zlib.decompress(chunks[b"IDAT"]))
    except (struct.error, zlib.error):
        return None
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    prev_line = [0] * (channels + width * channels)
    rows = []
    for _ in range(height):
        filter_type, line = data.read(1)[0], [0] * channels
        for index, byte in enumerate(data.read(width * channels)):
            a, b, c = line[index], prev_line[index + channels], prev_line[index]
            paeth_predictor = min(
                (a, b, c), key=lambda candidate: abs(a + b - c - candidate)
            )
            line.append(
                (byte + (0, a, b, (a + b) // 2, paeth_predictor)[filter_type]) % 256
            )
        samples, prev_line = [
            line[start : start + channels]
            for start in range(channels, len(line), channels)
        ], line
        if colour_type == 3:
            samples = [
                chunks[b"PLTE"][3 * index : 3 * index + 3] for (index,) in samples
            ]
        rows.append(
            [
                tuple(pixel[:3]) if len(pixel) > 2 else (pixel[0],) * 3
                for pixel in samples
            ]
        )
    return rows


def is_supported(content_type: str) -> bool:
    return (
        content_type.startswith("image/") or content_type == "application/octet-stream"
    )


def detect(content: bytes) -> list[dict] | None:
    """Return the stub detector's detections at a confidence threshold of 0.25, or None if the image is corrupt."""
    if (rows := decode(content)) is None:
        return None
    coords_by_colour = defaultdict(list)
    for y, row in enumerate(rows):
        for x, colour in enumerate(row):
            if len(set(colour)) > 1 and colour[1] / 255 >= 0.25:
                coords_by_colour[colour].append((x, y))
    detections = []
    for red, green, blue in sorted(
        coords_by_colour, key=lambda colour: (-colour[1], colour)
    ):
        xs, ys = zip(*coords_by_colour[red, green, blue])
        box = {"x1": min(xs), "y1": min(ys), "x2": max(xs) + 1, "y2": max(ys) + 1}
        detections.append(
            {
                "class_id": red // 43,
                "class_name": class_name(red // 43),
                "confidence": green / 255,
                **box,
            }
        )
    return detections


def format_summary(detections: list[dict], threshold: float) -> str:
    counts = [
        f"{len(rows)} {name}"
        for (name,), rows in sorted(group_by(detections, "class_name").items())
    ]
    return (
        f"Detectados: {', '.join(counts) or '0 objetos'} con confianza >{threshold:.1f}"
    )


def read_archive_members(content: bytes) -> list[dict] | None:
    try:
        data = gzip.decompress(content)
        with tarfile.open(fileobj=io.BytesIO(data), mode="r:") as archive:
            members = [
                (entry, archive.extractfile(entry).read() if entry.isfile() else None)
                for entry in archive
            ]
    except (tarfile.TarError, OSError, EOFError, zlib.error):
        return None
    if len(data) % 512:
        return None
    return [
        {
            "pos": pos,
            "member": entry.name,
            "is_file": entry.isfile(),
            "content": content,
        }
        | (
            {"size": len(content), "content_md5": md5(content)}
            if entry.isfile()
            else {}
        )
        for pos, (entry, content) in enumerate(members)
    ]


def select_member(members: list[dict], file_name: str) -> dict:
    matches = [
        row
        for row in members
        if row["is_file"] and row["member"].lstrip("./").split("/")[-1] == file_name
    ]
    preferred = [
        row
        for row in matches
        if row["member"].lstrip("./") == f"evaluation/{file_name}"
    ]
    return (
        {**(preferred[0] if preferred else matches[-1]), "preferred": bool(preferred)}
        if matches
        else {}
    )


def parse_epochs(csv_bytes: bytes) -> list[dict]:
    header, *lines = [
        [cell.strip() for cell in line.split(",")]
        for line in csv_bytes.decode().split("\n")
    ]
    columns = {
        "precision": "precision",
        "recall": "recall",
        "map50": "mAP50",
        "map50_95": "mAP50-95",
    }
    history = {}
    for row in (dict(zip(header, line)) for line in lines):
        if re.fullmatch(r"[0-9]{1,9}", row.get("epoch", "")):
            metrics = {
                name: _parse_finite_float(row.get(f"metrics/{key}(B)", ""))
                for name, key in columns.items()
            }
            history[int(row["epoch"])] = metrics
    return [{"epoch": epoch, **metrics} for epoch, metrics in history.items()]


def _parse_finite_float(text: str) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None
