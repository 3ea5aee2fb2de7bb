"""Parsing, auditing and type inference for CSV files stored in a column, one file per row.

Each file is processed within its own row, so none of these operations requires a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.csv_text import (
    drop_header,
    csv_fields,
    parse_csv_records,
    get_field_at,
    find_column_index,
)
from staycast.functions.scalars import array_literal, is_missing, let, parse_key

# Inferred types from narrowest to widest: each can hold every value of the preceding types.
_TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+\.[0-9]+ *\z"

Parser = Callable[[Column], Column]


def read_records(
    files_df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    parsers: Mapping[str, Parser],
    case_insensitive_cols: Sequence[str] = (),
    extras_col: str | None = None,
) -> DataFrame:
    """Return one row per CSV data record, with its file's ``keep_cols`` and one column per parser.

    Fields are resolved against each file's header and are null if the column is missing. The
    lowercase names in ``case_insensitive_cols`` match headers case-insensitively. If set,
    ``extras_col`` names an extra map column from each header without a parser to its trimmed value.
    """

    def normalize_case(name: Column) -> Column:
        return F.when(
            F.lower(name).isin(*case_insensitive_cols), F.lower(name)
        ).otherwise(name)

    header = F.transform(csv_fields(F.get("records", 0)), normalize_case)
    expected = array_literal(list(parsers), "array<string>")
    positions = let(
        header, lambda cols: F.transform(expected, lambda n: find_column_index(cols, n))
    )

    entries = F.transform(
        header, lambda name, position: F.struct(name.alias("name"), position)
    )
    unparsed = F.map_from_entries(
        F.filter(entries, lambda entry: ~entry["name"].isin(*parsers))
    )

    def parse_record(fields: Column) -> Column:
        def build_row(values: Column) -> Column:
            columns = [
                parsers[name](values[i]).alias(name) for i, name in enumerate(parsers)
            ]
            if extras_col:
                extras = F.transform_values(
                    "unparsed", lambda _, pos: F.trim(get_field_at(fields, pos))
                )
                columns.append(extras.alias(extras_col))
            return F.struct(*columns)

        return let(
            F.transform("positions", lambda position: get_field_at(fields, position)),
            build_row,
        )

    return (
        files_df.select(*keep_cols, parse_csv_records(F.col(text_col)).alias("records"))
        .withColumns({"positions": positions, "unparsed": unparsed})
        .withColumn("record", F.explode(drop_header(F.col("records"))))
        .select(
            *keep_cols,
            F.inline(F.array(let(csv_fields(F.col("record")), parse_record))),
        )
    )


def _with_parsed_csv(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Parse the CSV text once and call ``func`` with the header and the array of data records."""
    return let(
        F.transform(parse_csv_records(text), csv_fields),
        lambda rows: let(
            drop_header(rows), lambda records: func(F.get(rows, 0), records)
        ),
    )


def _column_values(records: Column, position: Column) -> Column:
    return let(
        position,
        lambda pos: F.transform(records, lambda fields: get_field_at(fields, pos)),
    )


def _count_duplicated_values(values: Column) -> Column:
    """Count the distinct values that occur more than once, treating null as a value."""

    def find_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda value, i: (i > 0) & value.eqNullSafe(F.get(ordered, i - 1))
        )

    return F.size(F.array_distinct(let(F.sort_array(values), find_duplicates)))


def _count_missing(records: Column, position: Column) -> Column:
    return F.size(F.filter(records, lambda fields: is_missing(F.get(fields, position))))


def _count_by_value(values: Column) -> Column:
    """Return an array of each distinct value (``item``), including null, and its count (``n``)."""

    def run_length_encode(ordered: Column) -> Column:
        def get_run_end(value: Column, i: Column) -> Column:
            is_last = (i + 1 == F.size(ordered)) | ~value.eqNullSafe(
                F.get(ordered, i + 1)
            )
            return F.when(is_last, i + 1)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, i: Column) -> Column:
                n = end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
                return F.struct(
                    ordered[end - 1].cast("string").alias("item"), n.alias("n")
                )

            return F.transform(run_ends, encode_run)

        return let(
            F.filter(F.transform(ordered, get_run_end), F.isnotnull), encode_runs
        )

    return let(F.sort_array(values), run_length_encode)


def list_audit_findings(
    text: Column,
    key: str,
    max_missing_ratio: float,
    target: str | None,
    allowed: Sequence[str],
) -> Column:
    """Itemize the issues that ``audit_csv`` counts, as an array of (``finding``, ``item``, ``n``)."""

    def make_finding(
        name: str, item: Column | None = None, n: Column | None = None
    ) -> Column:
        details = F.lit(item).cast("string").alias("item"), F.lit(n).cast(
            "bigint"
        ).alias("n")
        return F.struct(F.lit(name).alias("finding"), *details)

    def run_check(
        name: str, counts: Column, is_violation: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            F.filter(counts, is_violation), lambda x: make_finding(name, x.item, x.n)
        )

    def check_keys(key_counts: Column) -> Column:
        null_keys = run_check("null_key", key_counts, lambda x: x.item.isNull())
        return F.concat(
            null_keys, run_check("duplicate_key", key_counts, lambda x: x.n > 1)
        )

    def check_file(header: Column, records: Column) -> Column:
        def get_missing_count(name: Column, position: Column) -> Column:
            return F.struct(
                name.alias("item"), _count_missing(records, position).alias("n")
            )

        keys = F.transform(
            _column_values(records, find_column_index(header, key)), parse_key
        )
        limit = max_missing_ratio * F.size(records)
        sparse = run_check(
            "sparse_column",
            F.transform(header, get_missing_count),
            lambda x: x.n > limit,
        )
        findings = [let(_count_by_value(keys), check_keys), sparse]
        if target:
            label_counts = _count_by_value(
                _column_values(records, find_column_index(header, target))
            )
            invalid = run_check(
                "odd_label", label_counts, lambda x: ~x.item.isin(*allowed)
            )
            no_label_col = F.array(make_finding("no_label_column"))
            findings.append(
                F.when(F.array_contains(header, target), invalid).otherwise(
                    no_label_col
                )
            )
        no_key_col = F.array(make_finding("no_key_column"))
        return F.when(F.array_contains(header, key), F.concat(*findings)).otherwise(
            no_key_col
        )

    return F.when(text.isNull(), F.array(make_finding("no_file"))).otherwise(
        _with_parsed_csv(text, check_file)
    )


def audit_csv(
    text: Column,
    key: str,
    max_missing_ratio: float,
    target: str,
    allowed: Sequence[str],
) -> Column:
    """Return a struct of data quality metrics, or null if the file is null or has no key column.

    Its fields are ``rows``, ``null_keys``, ``duplicate_keys``, ``sparse_columns`` and
    ``labels_valid``, which is null if the target column is missing.
    """

    def compute_metrics(header: Column, records: Column) -> Column:
        def is_sparse(_: Column, position: Column) -> Column:
            return _count_missing(records, position) > max_missing_ratio * F.size(
                records
            )

        labels = _column_values(records, find_column_index(header, target))
        labels_valid = F.forall(
            labels, lambda label: label.isNull() | label.isin(*allowed)
        )
        metrics = let(
            F.transform(
                _column_values(records, find_column_index(header, key)), parse_key
            ),
            lambda keys: F.struct(
                F.size(records).cast("bigint").alias("rows"),
                F.size(F.filter(keys, F.isnull)).cast("bigint").alias("null_keys"),
                _count_duplicated_values(keys).cast("bigint").alias("duplicate_keys"),
                F.size(F.filter(header, is_sparse)).alias("sparse_columns"),
                F.when(F.array_contains(header, target), labels_valid).alias(
                    "labels_valid"
                ),
            ),
        )
        return F.when(F.array_contains(header, key), metrics)

    return _with_parsed_csv(text, compute_metrics)


def _infer_narrowest_type(value: Column) -> Column:
    integer_type_index = (
        F.when(value.try_cast("int").isNotNull(), _TYPE_WIDENING_ORDER.index("int"))
        .when(
            value.try_cast("bigint").isNotNull(), _TYPE_WIDENING_ORDER.index("bigint")
        )
        .otherwise(_TYPE_WIDENING_ORDER.index("double"))
    )
    return (
        F.when(value.rlike(_INTEGER_PATTERN), integer_type_index)
        .when(value.rlike(_DECIMAL_PATTERN), _TYPE_WIDENING_ORDER.index("double"))
        .otherwise(_TYPE_WIDENING_ORDER.index("string"))
    )


def infer_types(
    files_df: DataFrame, text_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per file and CSV column, with the narrowest type that fits all its values."""

    def profile_columns(header: Column, records: Column) -> Column:
        def profile_column(name: Column, position: Column) -> Column:
            values = F.filter(_column_values(records, position), F.isnotnull)
            return F.struct(
                position.alias("column_index"),
                name.alias("column_name"),
                F.transform(values, _infer_narrowest_type).alias("types"),
            )

        return F.transform(header, profile_column)

    widest_type = array_literal(_TYPE_WIDENING_ORDER, "array<string>")[
        F.array_max("types")
    ]
    return files_df.select(
        *keep_cols, F.inline(_with_parsed_csv(F.col(text_col), profile_columns))
    ).select(
        *keep_cols,
        "column_index",
        "column_name",
        F.size("types").cast("bigint").alias("n_values"),
        F.coalesce(widest_type, F.lit("string")).alias("data_type"),
    )
