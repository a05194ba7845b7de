"""Raw input table schemas and table I/O helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ad_bids": "line_no long, market_id long, advertiser_id long, keyword string, bid_value double, budget double",
    "ad_queries": "seq long, market_id long, keyword string",
    "auctions": (
        "line_no long, category string, currency string, seller_rating int, duration_days int, end_day string, "
        "close_price double, open_price double, competitive int"
    ),
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "friendships": "src long, dst long",
    "lookup_lines": "line_no long, list_name string, item_id long, good_id long, entry string",
    "movie_ratings": (
        "line_no long, split_name string, user_id long, movie_id long, rating double, date_day int, "
        "date_month int, date_year int, date_hour int, date_minute int, date_second int"
    ),
    "plays": "user_id long, artist_id long, play_count long",
    "posts": "post_id long, sent_at timestamp_ntz, split_name string, polarity string, body string",
    "profiles": "member_id long, house_id long, attrs array<double>",
    "quiz_attempts": (
        "course string, quiz string, row_no long, student_id long, attempt_state string, started_on string, "
        "completed string, time_taken string, grade double, q1 string, q2 string, q3 string, q4 string, "
        "q5 string, q6 string"
    ),
    "series_values": "line_no long, series_id long, kind string, stage string, t int, y double",
    "surface_files": "file_path string, file_bytes binary",
}

_CATALOG_PREFIX = "table:"


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<tables>/<name>.parquet``. The explicit schema avoids schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def load_list(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Load one lookup list (artists, genres, stop words, ...) from ``lookup_lines``."""
    return lines_of(load(spark, tables, "lookup_lines"), name)


def lines_of(lookup_lines: DataFrame, name: str) -> DataFrame:
    """Return ``line_no, item_id, good_id, entry`` for the named lookup list."""
    return lookup_lines.filter(lookup_lines.list_name == name).drop("list_name")


def is_table(location: str) -> bool:
    """Return whether ``location`` is a table (``*.parquet`` or ``table:<catalog name>``) rather than raw files."""
    return location.startswith(_CATALOG_PREFIX) or location.rstrip("/").endswith(
        ".parquet"
    )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet path, or a catalog table given as ``table:<name>``."""
    if location.startswith(_CATALOG_PREFIX):
        return spark.table(location.removeprefix(_CATALOG_PREFIX))
    return spark.read.parquet(location)


def write_tables(folder: str, **results: DataFrame) -> None:
    """Write each DataFrame to ``<folder>/<name>.parquet``. Existing data is never overwritten."""
    for name, df in results.items():
        df.write.parquet(f"{folder}/{name}.parquet")
