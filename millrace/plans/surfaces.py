"""Surface defect segmentation: image-mask pairing, sampling, scoring and training.

The input is a directory tree or a table of its files. Each ``<lot>/Class<n>/<Train or Test>`` directory contains the
images, and its ``Label`` subdirectory contains the ground-truth masks and the ``Labels.txt`` label file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.images import scoring
from millrace.operators.images.scoring import ContrastModel, Model, OnnxModel
from millrace.operators.images.training import TrainedSegmenter, train_segmenter
from millrace.operators.images.unet import UNet
from millrace.operators.ordering import keep_last
from millrace.operators.sampling import mark_exact_sample, sample_n
from millrace.runtime import (
    materialize,
    scratch_path,
    repartition_for_compute,
    repartition_if_small,
)
from millrace.sources.delimited import fixed_width_fields
from millrace.sources.files import discover_files
from millrace.sources.tables import is_table, load, read_table, write_tables

CLEAN_PER_SUBSET = 480
VALIDATION_ONE_IN = 5
QUICK_TEST_IMAGES = 24

_LABEL_FILE = r"(?s)^(.*/Class([1-6])/(Train|Test))/Label/Labels\.txt\z"
# Start and end positions (1-based, inclusive) of each fixed-width field in a label file.
_LABEL_FIELDS = {"flag": (6, 6), "image": (8, 15), "mask": (19, 32)}


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """Read ``file_path`` and ``file_bytes`` from a table or a directory tree."""
    return (
        read_table(spark, source) if is_table(source) else discover_files(spark, source)
    )


def read_model(spark: SparkSession, location: str | None) -> Model:
    """Load an ONNX file or the best checkpoint in a training directory, defaulting to the contrast model."""
    if not location:
        return ContrastModel()
    if location.endswith(".onnx"):
        return OnnxModel(
            bytes(spark.read.format("binaryFile").load(location).first().content)
        )
    return TrainedSegmenter.load_best(spark, location)


def parse_label_files(files: DataFrame) -> DataFrame:
    """Parse label files into one row per image with its expected mask path, keeping the last of any duplicates."""
    labels = files.filter(
        F.col("file_path").endswith("/Labels.txt")
        & F.col("file_path").rlike(_LABEL_FILE)
    )
    folder, class_no, subset = (
        F.regexp_extract("file_path", _LABEL_FILE, group) for group in (1, 2, 3)
    )
    text = F.make_valid_utf8(F.col("file_bytes").cast("string"))
    lines = labels.select(
        folder.alias("folder"),
        class_no.try_cast("int").alias("class_no"),
        subset.alias("subset"),
        F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line"),
    )
    entries = lines.select("*", *fixed_width_fields("line", _LABEL_FIELDS)).filter(
        "line_no > 0 AND image != ''"
    )
    return keep_last(entries.drop("line"), ["folder", "image"], "line_no").selectExpr(
        "concat(folder, '/', image) AS image_path",
        "concat(folder, '/Label/', IF(flag = '1', mask, substring_index(image, '.', 1) || '_label.PNG')) AS mask_path",
        "class_no",
        "subset",
        "int(flag = '1') AS defect",
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """Return the listed image-mask pairs for which both files exist."""
    pairs = parse_label_files(files)
    for path_col in "mask_path", "image_path":
        pairs = pairs.join(
            files.select(F.col("file_path").alias(path_col)), path_col, "left_semi"
        )
    return pairs


def join_file_contents(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``image_bytes`` and ``mask_bytes``, drop pairs with a missing file, and repartition for decoding."""
    for kind in "mask", "image":
        pairs = pairs.join(
            files.selectExpr(
                f"file_path AS {kind}_path", f"file_bytes AS {kind}_bytes"
            ),
            f"{kind}_path",
        )
    return repartition_for_compute(pairs, "image_path")


def sample_training_pairs(
    pairs: DataFrame, clean_per_subset: int = CLEAN_PER_SUBSET, seed: int = 0
) -> DataFrame:
    """Keep all defective pairs, downsample the clean ones, and add a ``role`` and a ``quick_test`` flag."""
    key_cols = ["image_path"]
    pairs = materialize(pairs)
    clean = sample_n(
        pairs.filter("defect = 0"), key_cols, clean_per_subset, seed, by=["subset"]
    )
    sampled = materialize(pairs.filter("defect = 1").union(clean))
    test = sampled.filter("subset = 'Test'")
    quick_test = sample_n(test, key_cols, QUICK_TEST_IMAGES, seed + 1).selectExpr(
        *key_cols, "true AS drawn"
    )
    train = _assign_validation_split(
        sampled.filter("subset = 'Train'"), seed + 2
    ).withColumn("quick_test", F.lit(False))
    return train.union(
        test.join(quick_test, key_cols, "left").selectExpr(
            *pairs.columns, "'test'", "drawn IS NOT NULL"
        )
    )


def segment_test_images(
    files: DataFrame, model: Model, with_masks: bool = True
) -> DataFrame:
    """Run ``model`` on every test pair for which both files exist."""
    test_files = files.filter(F.col("file_path").contains("/Test/"))
    pairs = join_file_contents(
        parse_label_files(files).filter("subset = 'Test'"), test_files
    )
    return scoring.segment_images(pairs, model, with_masks=with_masks)


def dice_by_class(segmented: DataFrame) -> DataFrame:
    """Compute the Dice coefficient over all pixels of each class, with the overall score as class 0."""
    return scoring.pooled_dice(segmented, "class_no").fillna({"class_no": 0})


def compute_mask_scores(segmented: DataFrame) -> DataFrame:
    """Return each readable image's mask area fractions, Dice coefficient and, if present, predicted mask."""
    return segmented.filter("readable").select(
        "image_path",
        "defect",
        (F.col("hard_area") / scoring.IMAGE_SIZE**2).alias("predicted_share"),
        (F.col("true_area") / scoring.IMAGE_SIZE**2).alias("true_share"),
        scoring.dice("hard_overlap", "true_area", "hard_area").alias("dice"),
        *(["predicted_mask"] if "predicted_mask" in segmented.columns else []),
    )


def train_on_images(
    files: DataFrame, checkpoint_dir: str, network: UNet = UNet(), epochs: int = 6
) -> DataFrame:
    """Train a segmenter on the Train subset with a 20% validation split, saving a checkpoint after each epoch."""
    pairs = materialize(
        join_file_contents(
            _assign_validation_split(
                materialize(build_manifest(files).filter("subset = 'Train'"))
            ),
            files,
        )
    )
    return train_segmenter(
        pairs.filter("role = 'train'"),
        pairs.filter("role = 'validation'"),
        checkpoint_dir,
        network,
        epochs,
    )


def _assign_validation_split(train: DataFrame, seed: int = 2) -> DataFrame:
    flagged = mark_exact_sample(
        train, ["image_path"], lambda n: F.ceil(n / VALIDATION_ONE_IN), seed, "drawn"
    )
    return flagged.selectExpr(
        *train.columns, "IF(drawn, 'validation', 'train') AS role"
    )


def _png_files(files: DataFrame) -> DataFrame:
    return repartition_if_small(
        files.filter(F.col("file_path").endswith(".PNG")), "file_path"
    )


def surface_image_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Pair each listed image with its mask, skipping pairs with a missing file."""
    return build_manifest(load(spark, tables, "surface_files"))


def surface_training_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Rebalance defective and clean pairs, then assign a validation split and a quick-test sample."""
    return sample_training_pairs(surface_image_manifest(spark, tables))


def surface_images_prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each PNG file decodes, with summary statistics at the model's input size."""
    return scoring.prepare_images(
        _png_files(load(spark, tables, "surface_files")), with_pixels=False
    )


def surface_defect_masks(spark: SparkSession, tables: str) -> DataFrame:
    """Score the contrast model's binary mask against the ground truth for each test image."""
    return compute_mask_scores(
        segment_test_images(
            load(spark, tables, "surface_files"), ContrastModel(), with_masks=False
        )
    )


def defect_segmentation_dice(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class and overall Dice between the contrast model's probabilities and the ground-truth masks."""
    return dice_by_class(
        segment_test_images(
            load(spark, tables, "surface_files"), ContrastModel(), with_masks=False
        )
    )


def defect_segmenter_training(spark: SparkSession, tables: str) -> DataFrame:
    """Train a U-Net on the images and masks, and return the loss and validation Dice for each epoch."""
    return train_on_images(
        load(spark, tables, "surface_files"), scratch_path(spark, "segmenter")
    )


def run_image_preparation(
    spark: SparkSession, source: str, output: str, size: int = scoring.IMAGE_SIZE
) -> None:
    """Resize each PNG in a directory tree or table and write its pixels as floats, flagging unreadable files."""
    write_tables(
        output,
        images=scoring.prepare_images(_png_files(read_files(spark, source)), size),
    )


def run_defect_scoring(
    spark: SparkSession, source: str, output: str, model: str | None = None
) -> None:
    """Score the test images with a model, and write the masks, the Dice report and counts of skipped files."""
    files = read_files(spark, source)
    segmented = materialize(segment_test_images(files, read_model(spark, model)))
    test_labels = parse_label_files(files).filter("subset = 'Test'")
    skip_counts = test_labels.join(segmented, "image_path", "left").selectExpr(
        "count(*) AS n_listed",
        "count_if(readable IS NULL) AS n_missing",
        "count_if(NOT readable) AS n_unreadable",
    )
    write_tables(
        output,
        masks=compute_mask_scores(segmented),
        dice=dice_by_class(segmented),
        skipped=skip_counts,
    )


def run_segmenter_training(
    spark: SparkSession,
    source: str,
    output: str,
    epochs: int = 50,
    size: int = 32,
    depth: int = 2,
    filters: int = 8,
) -> DataFrame:
    """Train a U-Net on tiles of the given size, checkpointing each epoch. Rerun to resume or extend training."""
    return train_on_images(
        read_files(spark, source), output, UNet(size, depth, filters), epochs
    )
