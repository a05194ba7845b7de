"""Image preprocessing and segmentation scoring.

A resized image is about 1 MB, so it stays local to the task that decoded it unless the caller requests its pixels.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.scalars import ColumnOrName, as_column
from millrace.operators.images.pixels import decode_gray, nonzero_rows, resize

# A model maps a square grayscale image in [0, 1] to per-pixel defect probabilities. If its ``takes_any_size``
# attribute is true, the input is not resized. If ``takes_out`` is true, the input is also passed as the ``out`` buffer.
Model = Callable[[np.ndarray], np.ndarray]

IMAGE_SIZE = 512
_IMAGES_PER_BATCH = 32


@dataclass(frozen=True)
class ContrastModel:
    """Classify a pixel as a defect if it differs from the image mean by more than ``threshold``."""

    threshold: float = 0.18
    steepness: float = 60.0
    takes_out = True

    def __call__(self, image: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """Compute ``1 / (1 + exp(steepness * (threshold - |image - mean|)))`` using a single buffer."""
        out = np.subtract(image, image.mean(), out=out)
        np.subtract(self.threshold, np.abs(out, out=out), out=out)
        out *= self.steepness
        np.exp(out, out=out)
        out += 1
        return np.reciprocal(out, out=out)


class OnnxModel:
    """An ONNX model whose input and output are batches of (height, width, 1) floats.

    Requires ``onnxruntime`` on the executors. The model is loaded once per task.
    """

    def __init__(self, content: bytes):
        self._content = content
        self._session = None

    def __call__(self, image: np.ndarray) -> np.ndarray:
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(self._content, options)
        batch = image.astype(np.float32)[None, :, :, None]
        return self._session.run(None, {self._session.get_inputs()[0].name: batch})[
            0
        ].reshape(image.shape)


def dice(
    overlap: ColumnOrName, true_area: ColumnOrName, predicted_area: ColumnOrName
) -> Column:
    """Compute the Dice coefficient, smoothed so that two empty masks score 1."""
    return (2 * as_column(overlap) + 1) / (
        as_column(true_area) + as_column(predicted_area) + 1
    )


def overall_dice() -> Column:
    """Return an aggregate expression for soft Dice over all pixels in the output of :func:`segment_images`."""
    return dice(F.sum("soft_overlap"), F.sum("true_area"), F.sum("soft_area"))


def _map_images(
    df: DataFrame, image_cols: list[str], map_fn: Callable[..., dict], schema: str
) -> DataFrame:
    """Decode the PNGs in ``image_cols`` and replace them with ``readable`` and the fields returned by ``map_fn``."""
    other_cols = [name for name in df.columns if name not in image_cols]
    new_fields = StructType.fromDDL(f"readable boolean, {schema}")
    arrow_schema = to_arrow_schema(new_fields)

    def process_row(*encoded_images: pa.Scalar) -> dict:
        images = [decode_gray(encoded.as_py()) for encoded in encoded_images]
        if any(image is None for image in images):
            return {"readable": False}
        return {"readable": True, **map_fn(*images)}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _IMAGES_PER_BATCH):
                chunk = batch.slice(start, _IMAGES_PER_BATCH)
                rows = list(
                    itertools.starmap(
                        process_row, zip(*chunk.select(image_cols).columns)
                    )
                )
                results = pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield pa.record_batch(
                    [*chunk.select(other_cols).columns, *results.columns],
                    [*other_cols, *new_fields.names],
                )

    return df.mapInArrow(
        process_batches, StructType([*df.select(other_cols).schema, *new_fields])
    )


def prepare_images(
    files: DataFrame, size: int = IMAGE_SIZE, with_pixels: bool = True
) -> DataFrame:
    """Decode and resize ``file_bytes``, returning the original size, summary statistics and row-major ``pixels``.

    Files that fail to decode have ``readable`` set to false and nulls in the derived columns.
    """

    def preprocess_image(image: np.ndarray) -> dict:
        resized = resize(image, size)
        return {
            "height": image.shape[0],
            "width": image.shape[1],
            "mean_pixel": resized.mean(),
            "min_pixel": resized.min(),
            "max_pixel": resized.max(),
            "top_left_mean": resized[: size // 4, : size // 4].mean(),
            "pixels": resized.astype(np.float32).ravel() if with_pixels else None,
        }

    schema = "height int, width int, mean_pixel double, min_pixel double, max_pixel double, top_left_mean double"
    return _map_images(
        files,
        ["file_bytes"],
        preprocess_image,
        schema + (", pixels array<float>" if with_pixels else ""),
    )


def segment_images(
    pairs: DataFrame,
    model: Model,
    size: int | None = IMAGE_SIZE,
    with_masks: bool = True,
) -> DataFrame:
    """Run a model on ``image_bytes`` and score it against ``mask_bytes`` at ``size`` (the mask's size if None).

    Returns ``true_area``, the ``soft_area`` and ``soft_overlap`` of the probabilities, and the ``hard_area`` and
    ``hard_overlap`` of the pixels with probability >= 0.5. ``predicted_mask`` is the thresholded mask,
    bit-packed in row-major order.
    """

    def score_image(image: np.ndarray, mask: np.ndarray) -> dict:
        shape = (size, size) if size else mask.shape
        # Skip all-zero mask rows, which contribute nothing to the true area or overlaps.
        mask_rows = nonzero_rows(mask, shape[0])
        true_mask = resize(mask, shape, mask_rows)
        probabilities = _predict_probabilities(model, image, shape)
        predicted_mask = probabilities >= 0.5
        return {
            "true_area": true_mask.sum(),
            "soft_area": probabilities.sum(),
            "soft_overlap": np.vdot(true_mask, probabilities[mask_rows]),
            "hard_area": float(np.count_nonzero(predicted_mask)),
            "hard_overlap": true_mask[predicted_mask[mask_rows]].sum(),
            "predicted_mask": (
                np.packbits(predicted_mask).tobytes() if with_masks else None
            ),
        }

    schema = "true_area double, soft_area double, soft_overlap double, hard_area double, hard_overlap double"
    if with_masks:
        schema += ", predicted_mask binary"
    return _map_images(pairs, ["image_bytes", "mask_bytes"], score_image, schema)


def _predict_probabilities(
    model: Model, image: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    if getattr(model, "takes_any_size", False):
        return resize(model(image).astype(np.float64), shape)
    resized = resize(image, shape)
    probabilities = (
        model(resized, out=resized)
        if getattr(model, "takes_out", False)
        else model(resized)
    )
    return probabilities.astype(np.float64, copy=False)


def pooled_dice(scores: DataFrame, by: str) -> DataFrame:
    """Compute ``n_images`` and pixel-pooled ``dice`` and ``loss`` per group, plus a grand total with a null key."""
    pooled = (
        scores.where("readable")
        .rollup(by)
        .agg(F.count("*").alias("n_images"), overall_dice().alias("dice"))
    )
    return pooled.withColumn("loss", 1 - F.col("dice"))
