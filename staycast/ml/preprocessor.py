"""Feature preprocessing: scaled numeric features followed by one-hot encoded categorical features.

MLlib's built-in stages have different semantics: its scaler uses the sample standard deviation and
zeroes constant columns, and its indexer cannot treat null as a category level.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import cached_property
from typing import Any, Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staycast.errors import TooLargeError
from staycast.functions.scalars import lookup, named, quoted
from staycast.operators.bounded import collect_bounded, create_local_dataframe
from staycast.operators.cleaning import get_numeric_columns
from staycast.sources.files import read_json, write_json

NUMERIC, INDICATOR = "numeric", "indicator"
# Features become model parameters, which have to fit in one process.
MAX_FEATURES = 1_000_000


@dataclass(frozen=True)
class Feature:
    """A model input: a numeric value scaled by ``divisor``, or an indicator for ``category``."""

    input_column: str
    kind: str
    category: str | None = None
    divisor: float = 1.0
    fill_value: float = 0.0

    @property
    def name(self) -> str:
        return (
            self.input_column
            if self.kind == NUMERIC
            else f"{self.input_column}_{self.category}"
        )

    def filled_sql(self) -> str:
        """Return SQL for a numeric feature's unscaled value, imputing nulls with ``fill_value``."""
        return f"coalesce(try_cast({quoted(self.input_column)} AS double), {self.fill_value!r}D)"


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessor that scales numeric columns and one-hot encodes categorical ones.

    Numeric values are divided by their population standard deviation but not centred, so vectors
    stay sparse; nulls are imputed with the mean. In categorical columns, null is a separate level
    and unseen levels are encoded as all zeros.
    """

    features: tuple[Feature, ...]

    @classmethod
    def fit(cls, df: DataFrame, exclude: Iterable[str] = ()) -> Self:
        """Fit on all columns not in ``exclude``, classed as numeric or categorical by data type."""
        return ColumnStatistics.collect(df, exclude).preprocessor()

    @cached_property
    def numeric(self) -> list[Feature]:
        """The numeric features, which come first in the feature vector."""
        return [feature for feature in self.features if feature.kind == NUMERIC]

    @cached_property
    def levels(self) -> dict[str, dict[str | None, int]]:
        """A mapping from level to feature index for each categorical column."""
        indexes = {}
        for index, feature in enumerate(self.features):
            if feature.kind == INDICATOR:
                indexes.setdefault(feature.input_column, {})[feature.category] = index
        return indexes

    def _scaled_sql(self) -> list[str]:
        return [
            f"{feature.filled_sql()} / {feature.divisor!r}D" for feature in self.numeric
        ]

    def _level_index(self, column: str) -> Column:
        """Return the feature index of the row's level in ``column``, or null if it is unseen."""
        return lookup(named(column).cast("string"), self.levels[column]).cast("int")

    def _level_indexes(self) -> Column:
        return F.array(*map(self._level_index, self.levels)).cast("array<int>")

    def numeric_values(self) -> Column:
        """Return an array of the row's scaled numeric values."""
        return F.expr(f"array({', '.join(self._scaled_sql())})")

    def indicator_indexes(self) -> Column:
        """Return an ascending array of the feature indexes of the row's active indicators."""
        return F.filter(self._level_indexes(), F.isnotnull)

    def unseen_levels(self) -> Column:
        """Count the row's categorical values that were not seen in training."""
        return F.size(F.filter(self._level_indexes(), F.isnull))

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the MLlib vector column ``features``."""
        scaled = {f"_number_{i}": sql for i, sql in enumerate(self._scaled_sql())}
        staged_df = df.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in scaled.items()]
        )
        staged_df, one_hot_cols = self._one_hot(staged_df)
        assembler = VectorAssembler(
            inputCols=[*scaled, *one_hot_cols], outputCol="features"
        )
        size_metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        vector = F.col("features").alias("features", metadata=size_metadata)
        return assembler.transform(staged_df).select(*map(quoted, df.columns), vector)

    def _one_hot(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """One-hot encode categorical columns; return the DataFrame and the vector column names."""
        if not self.levels:
            return df, []
        codes = {}
        for column, levels in self.levels.items():
            # Unseen levels map to one extra code, which the encoder drops. Declaring the
            # cardinality in the metadata saves the encoder a pass over the data.
            name = f"_code_{len(codes)}"
            code = F.coalesce(
                self._level_index(column) - min(levels.values()), F.lit(len(levels))
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(levels) + 1}}
            codes[name] = code.alias(name, metadata=metadata)
        indexed_df = df.select("*", *codes.values())
        vector_cols = [f"{name}_vector" for name in codes]
        encoder = OneHotEncoder(
            inputCols=list(codes), outputCols=vector_cols, dropLast=True
        )
        return encoder.fit(indexed_df).transform(indexed_df), vector_cols

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per feature, in feature index order."""
        rows = [
            (i, feature.name, *astuple(feature))
            for i, feature in enumerate(self.features)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "feature_index int, feature string, input_column string, kind string, "
            "category string, divisor double, fill_value double",
        )

    def to_document(self) -> dict[str, Any]:
        """Serialize the preprocessor to a JSON-compatible dict."""
        return {
            "numeric_columns": [feature.input_column for feature in self.numeric],
            "categorical_columns": list(self.levels),
            "features": [asdict(feature) for feature in self.features],
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        """Deserialize a preprocessor from the output of ``to_document``."""
        return cls(tuple(Feature(**fields) for fields in document["features"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the preprocessor to a single JSON file."""
        write_json(spark, path, self.to_document())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a preprocessor from a JSON file written by ``save``."""
        return cls.from_document(read_json(spark, path))


def _build_numeric_feature(name: str, group_stats: Sequence[Row]) -> Feature:
    """Build the feature for a numeric column by merging its per-group moments."""
    group_stats = [row for row in group_stats if row.n]
    if not group_stats:
        return Feature(name, NUMERIC)
    n = sum(row.n for row in group_stats)
    mean = math.fsum(row.n * row.mean for row in group_stats) / n
    sum_squares = math.fsum(
        row.n * (row.variance + (row.mean - mean) ** 2) for row in group_stats
    )
    has_variance = min(row.low for row in group_stats) < max(
        row.high for row in group_stats
    )
    return Feature(
        name, NUMERIC, None, math.sqrt(sum_squares / n) if has_variance else 1.0, mean
    )


@dataclass(frozen=True)
class ColumnStatistics:
    """Numeric moments and category level counts per group, such as per fold and class.

    The statistics are mergeable, so one pass can fit a preprocessor for any subset of the groups.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    cells: Sequence[Row]

    @classmethod
    def collect(
        cls,
        df: DataFrame,
        exclude: Iterable[str],
        by: Sequence[str] = (),
        num_groups: int = 1,
    ) -> Self:
        """Collect statistics, grouped by ``by``, for all columns not in ``exclude`` or ``by``.

        ``num_groups`` is the expected number of groups and scales the limit on collected rows.
        """
        inputs_df = df.drop(*exclude, *by)
        numeric = get_numeric_columns(inputs_df)
        categorical = [name for name in inputs_df.columns if name not in numeric]
        template = "struct(string({level}) AS level, double({number}) AS number)"
        exprs = [template.format(level="NULL", number=quoted(name)) for name in numeric]
        exprs += [
            template.format(level=quoted(name), number="NULL") for name in categorical
        ]
        exploded = df.selectExpr(
            *by, f"posexplode(array({', '.join(exprs)})) AS (position, cell)"
        )
        aggs = {
            "n": F.count,
            "mean": F.avg,
            "variance": F.var_pop,
            "low": F.min,
            "high": F.max,
        }
        stats_df = exploded.groupBy(*by, "position", "cell.level").agg(
            F.count("*").alias("rows"),
            *[fn("cell.number").alias(key) for key, fn in aggs.items()],
        )
        stats_rows = collect_bounded(
            stats_df, num_groups * MAX_FEATURES, "features in all parts"
        )
        return cls(numeric, categorical, stats_rows)

    def where(self, predicate: Callable[[Row], bool]) -> Self:
        """Return the statistics of the groups whose ``by`` values satisfy ``predicate``."""
        return replace(self, cells=list(filter(predicate, self.cells)))

    @property
    def rows(self) -> int:
        return sum(stats.rows for stats in self.cells if stats.position == 0)

    def preprocessor(self) -> Preprocessor:
        """Build a preprocessor fitted on the groups in these statistics."""
        by_column = defaultdict(list)
        names = [*self.numeric, *self.categorical]
        for stats in self.cells:
            by_column[names[stats.position]].append(stats)
        features = [
            _build_numeric_feature(name, by_column[name]) for name in self.numeric
        ]
        for name in self.categorical:
            levels = {stats.level for stats in by_column[name]}
            sorted_levels = sorted(levels, key=lambda level: (level is None, level))
            features += [Feature(name, INDICATOR, level) for level in sorted_levels]
        if len(features) > MAX_FEATURES:
            raise TooLargeError(f"more than {MAX_FEATURES:,} features")
        return Preprocessor(tuple(features))

    def level_shares(self) -> dict[tuple[str, str | None], float]:
        """Return the fraction of rows for each (categorical column, level) pair."""
        fractions = defaultdict(float)
        total_rows = self.rows
        for stats in self.cells:
            if (column_index := stats.position - len(self.numeric)) >= 0:
                fractions[self.categorical[column_index], stats.level] += (
                    stats.rows / total_rows
                )
        return fractions
