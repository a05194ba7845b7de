"""Column expressions for parsing and cleaning numeric values. Invalid input returns null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Tolerance for floating-point equality comparisons.
TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DURATION_PATTERN = r"^([0-9]+ mins?( [0-9]+ secs?)?|[0-9]+ secs?)\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape an arbitrary column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite, or null for null. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign and fractional part as a double. Any other format returns null."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_duration_seconds(text: ColumnOrName) -> Column:
    """Parse a duration such as ``12 mins 5 secs``, ``1 min`` or ``45 secs`` into seconds.

    A null duration returns 0. Any other format returns null.
    """
    text = as_column(text)

    def extract_amount(unit: str) -> Column:
        return F.concat(
            F.lit("0"), F.regexp_extract(text, f"([0-9]+) {unit}", 1)
        ).try_cast("long")

    seconds = F.try_add(
        F.try_multiply(extract_amount("min"), F.lit(60)), extract_amount("sec")
    )
    return F.when(text.isNull(), 0).when(text.rlike(_DURATION_PATTERN), seconds)


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round half up, even when floating-point error leaves the value just below the midpoint."""
    return F.round(as_column(value) + TOLERANCE, decimals)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a currency amount to integer cents so that sums are exact."""
    return F.round(finite_or_null(amount) * 100).try_cast("long")


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
