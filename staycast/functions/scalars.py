"""Scalar expressions for parsing, deriving and bucketing values."""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_PATTERN = r"\A *[+-]?[0-9]{1,9}(\.[0-9]+)? *\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_KEY_PATTERN = r"\A *[0-9]{1,18} *\z"
_LOOKUP_BUCKET_SIZE = 32


def quoted(name: str) -> str:
    """Quote a column name so that one like ``cost.center`` is not parsed as a nested field."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row, however often ``body`` references it.

    The optimizer inlines regular columns, even into higher-order array functions, but does not
    inline lambda arguments.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def is_missing(text: Column) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def parse_int(text: Column) -> Column:
    """Parse a number with up to nine integer digits, truncating toward zero; null if invalid."""
    return F.when(text.rlike(_INT_PATTERN), F.substring_index(text, ".", 1).cast("int"))


def parse_full_range_int(text: Column) -> Column:
    """Parse like ``parse_int``, but accept the full 32-bit integer range."""
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )


def parse_key(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for invalid input."""
    return F.when(text.rlike(_KEY_PATTERN), text.cast("bigint"))


def flag(text: Column, positive: str = "Yes") -> Column:
    """Return 1 if the string equals ``positive`` and 0 otherwise, preserving nulls."""
    return (text == positive).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def bucketize(
    value: Column,
    edges: Sequence[float],
    labels: Sequence,
    null_label: str | None = None,
) -> Column:
    """Return the label of the first bucket whose upper edge exceeds the value, or the last label.

    Nulls get ``null_label`` if provided, and the last label otherwise.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("bands need one more label than edges")
    cases = [F.when(value < edge, label) for edge, label in zip(edges, labels)]
    return F.coalesce(*cases, F.when(value.isNull(), null_label), F.lit(labels[-1]))


def bucket_sort_order(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bucket index, as labels don't sort alphabetically. Nulls are preserved."""
    return F.when(value.isNotNull(), bucketize(value, edges, range(1, len(edges) + 2)))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def array_literal(value: list, data_type: str) -> Column:
    """Build an array literal of any length from one JSON string, which Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def lookup(
    text: Column, mapping: Mapping[str | None, float], default: float | None = None
) -> Column:
    """Look up ``text`` in ``mapping``, falling back to ``default``. A ``None`` key matches null.

    Spark scans arrays linearly, so large mappings are split into small hash buckets.
    """
    buckets = [[] for _ in range(1 + len(mapping) // _LOOKUP_BUCKET_SIZE)]
    for key in mapping:
        if key is not None:
            buckets[zlib.crc32(key.encode()) % len(buckets)].append(key)
    bucket_idx = (F.crc32(text) % len(buckets)).cast("int") if len(buckets) > 1 else 0
    keys = array_literal(buckets, "array<array<string>>")[bucket_idx]
    values = array_literal(
        [[mapping[key] for key in bucket] for bucket in buckets], "array<array<double>>"
    )
    matched = F.get(values[bucket_idx], F.array_position(keys, text).cast("int") - 1)
    return F.coalesce(
        F.when(text.isNull(), mapping.get(None)).otherwise(matched), F.lit(default)
    )
