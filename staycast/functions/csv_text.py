"""Parse complete RFC 4180 CSV files stored in a string column.

``spark.read.csv`` applies one header to all its input, and ``from_csv`` parses one record with a
fixed schema. These expressions allow each row to contain a file with its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def parse_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first. Keep quoted line breaks and skip empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Backslash is not an escape character."""
    raw = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(record, ",")
    )


def drop_header(records: Column) -> Column:
    """Return all records except the first."""
    return F.slice(records, 2, F.size(records))


def find_column_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of ``name`` in the header, or -1 if there is no exact match."""
    return F.array_position(header, name).cast("int") - 1


def get_field_at(fields: Column, index: Column) -> Column:
    """Return the field at ``index``, or null if it is empty or the index is out of bounds."""
    field = F.get(fields, index)
    return F.when(field != "", field)
