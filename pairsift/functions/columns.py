"""Small helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    transform,
    unix_seconds,
)
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert a column name or number to a Column. Columns are returned unchanged."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: list, data_type: DataType | str) -> Column:
    """Encode a nested constant as a single literal so long lists do not bloat the query plan."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` once so array functions in `body` do not re-evaluate it for each element."""
    return transform(array(value), body)[0]


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
