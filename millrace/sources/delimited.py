"""Readers and writers for CSV and other delimited text. All readers require an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.scalars import ColumnOrName
from millrace.sources.files import read_numbered_lines

# Spark reads a quoted empty field as null unless nullValue is set, so use a Unicode noncharacter as a sentinel.
_UNUSED_NULL_MARKER = chr(0xFDD0)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header: bool = True,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read RFC 4180 CSV. If there is a header, it must match the schema's column names and order or the read fails.

    Empty and unparsable fields become null, and ``""`` becomes an empty string. Set ``multiline`` if
    quoted fields may contain line breaks; such files are read in parallel but are not splittable.
    """
    return spark.read.csv(
        path,
        schema,
        sep=sep,
        header=header,
        enforceSchema=not header,
        escape='"',
        multiLine=multiline,
        nullValue=_UNUSED_NULL_MARKER,
    )


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """Write RFC 4180 CSV that round-trips through :func:`read_csv`."""
    df.write.csv(
        path,
        sep=sep,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def parse_fields(fields: ColumnOrName, schema: str) -> list[Column]:
    """Cast the leading elements of a string array to typed columns. Missing or unparsable values become null."""
    return [
        F.get(fields, position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(StructType.fromDDL(schema))
    ]


def _split(line: str, sep: str | None) -> Column:
    return F.split(line, sep) if sep else F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str | None = None
) -> DataFrame:
    """Read unquoted text, splitting on the regex ``sep`` or on whitespace by default. Extra fields are ignored.

    Malformed lines are kept with null values so that the caller can count them.
    """
    fields = spark.read.text(path).select(_split("value", sep).alias("fields"))
    return fields.select(*parse_fields("fields", schema))


def read_delimited_in_order(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Like :func:`read_delimited`, but add a ``line_no`` column for files where later lines override earlier ones."""
    lines = read_numbered_lines(spark, path, across_files=True, header=header)
    fields = lines.select("line_no", _split("line", sep).alias("fields"))
    return fields.select("line_no", *parse_fields("fields", schema))


def fixed_width_fields(
    line: ColumnOrName, layout: Mapping[str, tuple[int, int]]
) -> list[Column]:
    """Extract trimmed fixed-width fields. ``layout`` maps each name to its 1-based, inclusive start and end."""
    return [
        F.trim(F.substring(line, start, end - start + 1)).alias(name)
        for name, (start, end) in layout.items()
    ]
