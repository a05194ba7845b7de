"""Data-parallel training of a segmentation network.

Images are split into tiles of the network's input size, one per row, so training uses every pixel at full resolution.
In each epoch, all shards start from the same weights and run Adam independently; their weights are then
averaged (local SGD; Stich, 2019). Each epoch is checkpointed with its metrics, and training resumes from the latest
checkpoint. Image-mask pairs have ``image_path``, ``image_bytes`` and ``mask_bytes`` columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.functions.arrow import from_bytes, rebatch_by_rows, to_bytes, to_numpy
from millrace.operators.images.pixels import decode_gray, resize
from millrace.operators.images.scoring import overall_dice, segment_images
from millrace.operators.images.unet import UNet
from millrace.runtime import (
    materialize_observed,
    release,
    create_local_df,
    repartition_evenly,
    sum_over_tasks,
)
from millrace.sources.commits import CommitLog

_EPOCH_SCHEMA = (
    "epoch int, n_images long, train_loss double, validation_dice double, size int, depth int, filters int, "
    "weights array<float>"
)
# Smaller shards would take too few optimizer steps between rounds of weight averaging.
_MIN_TILES_PER_SHARD = 192
_TILES_PER_BATCH = 64
_TILE_COLUMNS = ["image_path", "tile_no", "has_defect", "pixels"]
# Adam's decay rates for the first and second moment estimates.
_ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class TrainedSegmenter:
    """A network and its trained weights, supporting tiled inference on images of any size."""

    network: UNet
    weights: np.ndarray

    takes_any_size = True

    def __call__(self, image: np.ndarray) -> np.ndarray:
        padded, windows = _tile_image(image - image.mean(), self.network.size)
        probabilities = np.empty_like(padded)
        for batch in itertools.batched(windows, _TILES_PER_BATCH):
            for window, tile in zip(
                batch,
                self.network.predict(
                    self.weights, np.stack([padded[w] for w in batch])
                ),
            ):
                probabilities[window] = tile
        return probabilities[: image.shape[0], : image.shape[1]]

    @classmethod
    def load_best(cls, spark: SparkSession, checkpoint_dir: str) -> TrainedSegmenter:
        """Load the checkpoint with the highest validation Dice."""
        checkpoints = CommitLog(spark, checkpoint_dir, _EPOCH_SCHEMA).read()
        return cls.from_epoch(
            checkpoints.orderBy(F.desc("validation_dice"), F.desc("epoch")).first()
        )

    @classmethod
    def from_epoch(cls, checkpoint: Row | None) -> TrainedSegmenter:
        """Restore a model from an epoch's checkpoint row."""
        if checkpoint is None:
            raise ValueError("no saved epoch")
        return cls(
            UNet(checkpoint.size, checkpoint.depth, checkpoint.filters),
            np.array(checkpoint.weights, np.float32),
        )


def train_segmenter(
    train: DataFrame,
    validation: DataFrame,
    checkpoint_dir: str,
    network: UNet = UNet(),
    epochs: int = 6,
    batch_size: int = 4,
    learning_rate: float = 0.003,
    seed: int = 0,
    max_shards: int = 1024,
) -> DataFrame:
    """Train until ``checkpoint_dir`` has ``epochs`` epochs; return per-epoch loss and full-resolution validation Dice.

    All readable image-mask pairs are used. The loss is class-balanced, so defective and clean tiles have equal
    total weight.
    """
    spark = train.sparkSession
    commit_log = CommitLog(spark, checkpoint_dir, _EPOCH_SCHEMA)
    last_epoch = max(commit_log.numbers(), default=0)
    if last_epoch:
        model = TrainedSegmenter.from_epoch(commit_log.read([last_epoch]).first())
    else:
        model = TrainedSegmenter(network, network.initial_weights(seed))
    if model.network != network:
        raise ValueError(f"{checkpoint_dir} holds the weights of {model.network}")
    tiles, counts = materialize_observed(
        build_training_tiles(train, network.size),
        images=F.expr("count_if(tile_no = 0)"),
        clean=F.expr("count_if(NOT has_defect)"),
        defective=F.count_if("has_defect"),
    )
    n_tiles = counts["clean"] + counts["defective"]
    n_shards = max(1, min(max_shards, n_tiles // _MIN_TILES_PER_SHARD))
    class_weight = (
        n_tiles
        / 2
        / F.when(F.col("has_defect"), max(counts["defective"], 1)).otherwise(
            max(counts["clean"], 1)
        )
    )
    for epoch in range(last_epoch + 1, epochs + 1):
        sort_key = draws.random_key(seed + epoch, "image_path", "tile_no")
        sharded = tiles.withColumns(
            {
                "order": sort_key,
                "shard": F.pmod(sort_key, F.lit(n_shards)),
                "share": class_weight,
            }
        )
        shuffled = repartition_evenly(sharded, F.col("shard")).sortWithinPartitions(
            "shard", "order"
        )
        model, loss = _train_epoch(shuffled, model, batch_size, learning_rate)
        scored = segment_images(validation, model, size=None, with_masks=False)
        [val_dice] = scored.agg(overall_dice()).first()
        row = (
            epoch,
            counts["images"],
            loss,
            val_dice,
            network.size,
            network.depth,
            network.filters,
            model.weights,
        )
        commit_log.commit(epoch, create_local_df(spark, [row], _EPOCH_SCHEMA))
    release(tiles)
    return commit_log.read().select(
        "epoch", "n_images", "train_loss", "validation_dice"
    )


def build_training_tiles(pairs: DataFrame, tile_size: int) -> DataFrame:
    """Split readable pairs into tiles with ``image_path``, ``tile_no``, ``has_defect`` and image/mask ``pixels``."""

    def generate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, *encoded_images in itertools.chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            image, mask = (decode_gray(encoded.as_py()) for encoded in encoded_images)
            if image is not None and mask is not None:
                mask, windows = _tile_image(resize(mask, image.shape), tile_size)
                image, _ = _tile_image(image - image.mean(), tile_size)
                tiles = np.array([(image[window], mask[window]) for window in windows])
                columns = [
                    np.arange(len(tiles)),
                    tiles[:, 1].any(axis=(1, 2)),
                    to_bytes(tiles.reshape(len(tiles), -1)),
                ]
                yield pa.record_batch(
                    [pa.repeat(path, len(tiles)), *columns], _TILE_COLUMNS
                )

    inputs = pairs.select("image_path", "image_bytes", "mask_bytes")
    schema = "image_path string, tile_no long, has_defect boolean, pixels binary"
    return inputs.mapInArrow(
        lambda batches: rebatch_by_rows(generate_tiles(batches), _TILES_PER_BATCH),
        schema,
    )


def _tile_image(
    image: np.ndarray, size: int
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the image, mirror-padded if smaller than a tile, and its tile slices. The last tiles may overlap."""
    padded = np.pad(
        image, [(0, max(size - length, 0)) for length in image.shape], "symmetric"
    )
    starts = (
        [*range(0, length - size, size), length - size] for length in padded.shape
    )
    return padded, [
        np.s_[row : row + size, column : column + size]
        for row, column in itertools.product(*starts)
    ]


def _train_epoch(
    tiles: DataFrame, model: TrainedSegmenter, batch_size: int, learning_rate: float
) -> tuple[TrainedSegmenter, float | None]:
    """Train for one epoch on tiles sorted by ``shard``, and return the averaged model and mean loss."""
    network = model.network
    initial_weights = model.weights

    def run_adam(examples: Iterator[tuple]) -> np.ndarray:
        weights = initial_weights.copy()
        moments = np.zeros((2, len(initial_weights)), np.float32)
        betas = np.array(_ADAM_BETAS, np.float32)[:, None]
        n_examples = total_loss = 0
        for step, batch in enumerate(itertools.batched(examples, batch_size), 1):
            _, sample_weights, pixels = map(np.array, zip(*batch))
            images, masks = pixels.reshape(len(batch), 2, network.size, -1).swapaxes(
                0, 1
            )
            loss, gradient = network.loss(
                weights, images, masks, sample_weights[:, None, None]
            )
            moments = betas * moments + (1 - betas) * np.stack([gradient, gradient**2])
            # The first moment is not bias-corrected, which acts as a warmup at the start of each epoch.
            weights -= (
                learning_rate
                * moments[0]
                / (np.sqrt(moments[1] / (1 - betas[1] ** step)) + 1e-7)
            )
            n_examples = n_examples + len(batch)
            total_loss = total_loss + loss * len(batch)
        return np.concatenate([[n_examples, total_loss], n_examples * weights])

    def train_shards(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        examples = itertools.chain.from_iterable(
            zip(
                to_numpy(batch["shard"]),
                to_numpy(batch["share"]),
                from_bytes(batch["pixels"], 2 * network.size**2),
            )
            for batch in batches
        )
        shards = itertools.groupby(examples, key=lambda example: example[0])
        return sum(
            (run_adam(shard) for _, shard in shards), np.zeros(2 + len(initial_weights))
        )

    totals = sum_over_tasks(tiles, train_shards, 2 + len(initial_weights))
    if not totals[0]:
        return model, None
    means = totals / totals[0]
    return TrainedSegmenter(network, means[2:].astype(np.float32)), float(means[1])
