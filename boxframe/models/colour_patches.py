"""A stub detector for testing the scoring jobs. It extracts bounding boxes from synthetic images without training."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from boxframe.models.bands import band_edges, run_starts

# Red values per class: 0 to 42 is class 0, 43 to 85 is class 1, and so on.
_RED_STEP = 43


def detect_colour_patches(pixels: np.ndarray) -> np.ndarray:
    """Return one bounding box per non-grey colour. The red channel encodes the class and green the confidence."""
    if not pixels.size:
        return np.empty((0, 6))
    edges = band_edges(pixels)
    red, green, blue = pixels[edges[:-1]].transpose(2, 0, 1).astype(np.int32, order="C")
    packed = red << 16 | green << 8 | blue
    runs = np.flatnonzero(run_starts(packed))
    colours = packed.take(runs)
    non_grey_runs = np.flatnonzero(colours >> 8 != colours & 0xFFFF)
    if not non_grey_runs.size:
        return np.empty((0, 6))
    order = non_grey_runs[np.argsort(colours[non_grey_runs])]
    (band, x), length = (
        np.divmod(runs[order], packed.shape[1]),
        np.diff(runs, append=packed.size)[order],
    )
    group_starts = np.flatnonzero(np.diff(colours[order], prepend=-1))
    top_left = [
        np.minimum.reduceat(coords, group_starts) for coords in (x, edges[band])
    ]
    bottom_right = [
        np.maximum.reduceat(coords, group_starts)
        for coords in (x + length, edges[band + 1])
    ]
    box_colours = colours[order[group_starts]]
    return np.column_stack(
        [
            (box_colours >> 16) // _RED_STEP,
            (box_colours >> 8 & 0xFF) / 255,
            *top_left,
            *bottom_right,
        ]
    )


def load_colour_patch_detector() -> Callable[[np.ndarray], np.ndarray]:
    """Return the colour patch detector. Pass this function to a `Scorer` as its loader."""
    return detect_colour_patches


def build_shifted_detector(weights: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Build a stub of a deployed model. Class ids are rotated by `len(weights)`, so predictions identify the model."""

    def detect(pixels: np.ndarray) -> np.ndarray:
        detections = detect_colour_patches(pixels)
        detections[:, 0] = (detections[:, 0] + len(weights)) % (255 // _RED_STEP + 1)
        return detections

    return detect
