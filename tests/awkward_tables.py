"""Edge-case source tables with nulls, ties, duplicates, hot keys and malformed files.

All values, including the malformed JSON, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from staycast.sources.schemas import TABLES

KEYS = [None, -3, 0, 2**62, *range(1, 40)]
HOT_KEY = 7
TEXTS = [None, "", "  ", "a", " a ", "A", "a\t", "None", "é", "é", "～", "😀"]
LONG_TEXTS = ['x, "y"\r\nz\\', "line\rfeed\n", " padded\t"]
YES_NO = ["Yes", "No", "No", " Yes ", "yes", "Yes\t", "", None]
ANSWERS = [
    None,
    "",
    " ",
    "1",
    "5",
    " 3 ",
    "+2",
    "-0.5",
    "2.99999999999999999999",
    "4\n",
    "1e1",
]
NUMBERS = [None, -1, 0, 1, 2, 5, 10, 3333, 5000]
MODELS = ["LogReg", "logreg", "RF", "", "long" * 75, "a/b=c %41"]
SCORES = [None, float("nan"), -0.1, 1.1, 0.0, 1.0, 0.5, 0.3, 0.3, 0.7, 0.1, 1e-300]
EXIT_DAYS = [
    None,
    date(2024, 12, 31),
    date(2025, 10, 1),
    date(2025, 10, 2),
    date(2026, 1, 1),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    " { } ",
    '[{"RF": {"roc_auc": 0.9}}]',
    '{"RF": {"roc_auc": 0.9}',
    '{"RF": {"roc_auc": 0.9}} trailing',
    '{"RF": {"roc_auc": 0.9}}, {}',
    '{"RF": {"roc_auc": 0.9}}] trailing',
    '{"RF": {"roc_auc": 0.9}}, {}]',
    '{"RF": {"roc_auc": 0.9}, "rf": 3}',
    '{"RF": {"roc_auc": 0.9}, "rf": null}',
    '{"RF": [{"roc_auc": 0.9}]}',
    '{"RF": "{\\"roc_auc\\": 0.9}"}',
    "{'RF': {'roc_auc': 0.9}}",
]
METRIC_VALUES = [
    None,
    0.5,
    0.5,
    0.7324081679844514,
    1,
    3e-7,
    "0.9",
    True,
    [0.9],
    {"value": 0.9},
]


def write_table(folder: Path, name: str, rows: list[dict], part: int = 0) -> None:
    """Add one Parquet file to a source table. Missing columns are written as null."""
    path = folder / f"{name}.parquet" / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])), path)


def _make_feed(rng: random.Random, name: str, rows: list[dict]) -> list[dict]:
    """Assign IDs and timestamps with ties, then add duplicates and shuffle the rows."""
    id_column, time_column = TABLES[name].names[:2]
    boundaries = [datetime(2025, 1, 1), datetime(2025, 10, 1), datetime(2025, 12, 1)]
    offsets = [timedelta(0), timedelta(microseconds=-1), timedelta(days=6)]
    for row_id, row in enumerate(rows):
        row |= {
            id_column: row_id,
            time_column: rng.choice(boundaries) + rng.choice(offsets),
        }
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows
