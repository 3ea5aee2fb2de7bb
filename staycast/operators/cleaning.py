"""Schema-driven projections: trim strings, normalize column names and cast to declared types."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)

from staycast.errors import InputError
from staycast.functions.scalars import named, parse_full_range_int, parse_key


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns, in schema order."""
    return [
        f.name for f in df.schema if isinstance(f.dataType, NumericType | BooleanType)
    ]


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the given column names that exist in ``df``."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_column(df: DataFrame, name: str, input_name: str) -> None:
    """Raise ``InputError`` if the column is missing. The check is case-sensitive."""
    if name not in df.columns:
        raise InputError(f"{input_name} has no column {name}")


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column, preserving tabs, case and empty strings."""
    return df.withColumns(
        {name: F.trim(named(name)) for name in get_string_columns(df)}
    )


def normalize_key(df: DataFrame, key: str) -> DataFrame:
    """Normalize a string key column so that ' 7' matches '07' and blank values become null."""
    if key not in get_string_columns(df):
        return df
    trimmed_key = F.nullif(F.trim(named(key)), F.lit(""))
    parsed_key = parse_key(trimmed_key).cast("string")
    return df.withColumn(key, F.coalesce(parsed_key, trimmed_key))


def normalize_column_name(header: str, names: Iterable[str]) -> str:
    """Return the name matching ``header``, ignoring case and underscores, or else ``header``."""

    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    return next(
        (name for name in names if normalize(name) == normalize(header)), header
    )


def normalize_column_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename columns to match ``names``, e.g. ``MonthlyIncome`` to ``monthly_income``."""
    missing = [name for name in names if name not in df.columns]
    return (
        df.toDF(*[normalize_column_name(header, missing) for header in df.columns])
        if missing
        else df
    )


def cast_declared_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns declared in ``schema`` to their types. Invalid values become null."""
    casts = {}
    for name in get_existing_columns(df, schema.names):
        source_type = df.schema[name].dataType
        target_type = schema[name].dataType
        if isinstance(source_type, StringType) and isinstance(target_type, IntegerType):
            casts[name] = parse_full_range_int(named(name))
        elif source_type != target_type:
            casts[name] = named(name).try_cast(target_type)
    return df.withColumns(casts)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns and invalid values are null."""
    missing = {
        f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return (
        cast_declared_columns(df, schema)
        .withColumns(missing)
        .select(*map(named, schema.names))
    )
