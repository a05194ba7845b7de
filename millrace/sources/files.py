"""Read directory trees and plain text files as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.ordering import with_running_total
from millrace.runtime import materialize


def discover_files(
    spark: SparkSession, folder: str, glob: str = "*", pattern: str | None = None
) -> DataFrame:
    """Return ``file_path`` and ``file_bytes`` for files whose name matches ``glob``, searching ``folder`` recursively.

    ``pattern`` is an optional regex that must also match part of the file name. File contents are read only if
    ``file_bytes`` is used.
    """
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=glob)
        .load(folder)
    )
    if pattern:
        files = files.filter(F.substring_index("path", "/", -1).rlike(pattern))
    return files.selectExpr("path AS file_path", "content AS file_bytes")


def source_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def read_numbered_lines(
    spark: SparkSession, path: str, across_files: bool = False, header: bool = False
) -> DataFrame:
    """Read plain, gzip or bzip2 text files as ``file_path``, zero-based ``line_no`` and ``line``.

    Large files are still read in parallel: lines are numbered within each split, then offset by the
    line counts of the preceding splits. With ``across_files``, numbering continues across files in path order.
    With ``header``, the first line of each file is skipped and not numbered.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    lines = materialize(
        text_df.select(
            source_path().alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        )
    )
    header_offset = "int(split = 0)" if header else "0"
    split_aggs = F.expr(f"min(id) + {header_offset} AS first_id"), F.expr(
        f"count(*) - {header_offset} AS n"
    )
    splits = lines.groupBy("file_path", "split").agg(*split_aggs)
    if across_files:
        splits = with_running_total(splits, "n", ["file_path", "split"], "end")
    else:
        splits = splits.withColumn(
            "end", F.sum("n").over(Window.partitionBy("file_path").orderBy("split"))
        )
    joined_df = lines.join(splits, ["file_path", "split"]).filter("id >= first_id")
    return joined_df.selectExpr(
        "file_path", "end - n + id - first_id AS line_no", "line"
    )


def read_entries(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read a lookup file or folder of part files as ``line_no`` and ``entry``, optionally skipping each ``header``."""
    return read_numbered_lines(
        spark, path, across_files=True, header=header
    ).selectExpr("line_no", "line AS entry")


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list with one ``entry`` per line. Use when line order does not matter."""
    return spark.read.text(path).toDF("entry")


def write_lines_in_order(
    lines: DataFrame, order_col: str, line_col: str, path: str
) -> None:
    """Write text part files that are globally sorted by ``order_col`` when read in file name order."""
    lines.orderBy(order_col).select(line_col).write.text(path)
