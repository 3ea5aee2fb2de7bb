"""Parquet and JDBC storage backends for the dashboard's serving tables."""

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.domain import MODEL
from staycast.errors import StaycastError
from staycast.operators.cleaning import get_string_columns
from staycast.scratch import new_folder
from staycast.sources.model_table import ModelTable

_JDBC_CONFIG_PREFIX = "spark.staycast.jdbc."
_NUMBER_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE PRECISION"}
# PostgreSQL supports unbounded TEXT. Other databases use Derby's maximum VARCHAR length.
_POSTGRES_URL_PREFIX = "jdbc:postgresql:"
MAX_VARCHAR = 32_672


@dataclass(frozen=True, eq=False)
class ServingTable:
    """The name, schema and primary key of a table that the dashboard reads."""

    name: str
    schema: StructType
    key: tuple[str, ...]


TableLoads = Mapping[ServingTable, DataFrame]


@dataclass(frozen=True)
class FolderStore:
    """Stores serving tables as Parquet under a base path. Failed writes preserve existing rows."""

    spark: SparkSession
    path: str

    def replace_table(self, table: ServingTable, df: DataFrame) -> None:
        """Create the table if it does not exist, and replace all its rows."""
        self._stored(table).replace_all(df)

    def replace_models(self, loads: TableLoads, model_names: Collection[str]) -> None:
        """Replace the named models' rows in each table, leaving other models unchanged."""
        for table, df in loads.items():
            self._stored(table).replace_models(df, model_names)

    def read(self, table: ServingTable) -> DataFrame:
        """Read a serving table."""
        return self._stored(table).read()

    def _stored(self, table: ServingTable) -> ModelTable:
        return ModelTable(self.spark, f"{self.path}/{table.name}", table.schema)


def _execute(connection: JavaObject, sql: str, *params: str) -> None:
    with closing(connection.prepareStatement(sql)) as statement:
        for position, param in enumerate(params, start=1):
            statement.setString(position, param)
        statement.execute()


def _has_table(connection: JavaObject, name: str) -> bool:
    with suppress(Py4JJavaError):
        _execute(connection, f"SELECT 1 FROM {name} WHERE 1 = 0")
        return True
    return False


def _enforce_max_text_length(df: DataFrame, limit: int) -> DataFrame:
    """Add checks that raise an error on strings the database would silently truncate."""

    def check_length(name: str) -> Column:
        too_long = F.octet_length(F.encode(name, "UTF-16BE")) > 2 * limit
        error = F.raise_error(
            f"{name} is longer than the database's {limit:,} characters"
        )
        return F.when(too_long, error).otherwise(F.col(name))

    return df.withColumns({name: check_length(name) for name in get_string_columns(df)})


def _create_sql(table: ServingTable, types: Mapping[str, str]) -> str:
    columns = ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
    primary_key = ", ".join(f'"{name}"' for name in table.key)
    return f"CREATE TABLE {table.name} ({columns}, PRIMARY KEY ({primary_key}))"


def _copy_sql(table: ServingTable, types: Mapping[str, str], staging: str) -> str:
    # A task lost just after committing is retried, so the staging table may contain duplicates.
    values = ", ".join(
        f"CAST({name} AS {sql_type})" for name, sql_type in types.items()
    )
    return f"INSERT INTO {table.name} ({', '.join(types)}) SELECT DISTINCT {values} FROM {staging}"


@dataclass(frozen=True)
class DatabaseStore:
    """Stores serving tables in a database over JDBC.

    Executors load staging tables in parallel. A single transaction then swaps the staged rows in,
    so the dashboard sees an atomic update, and a failure leaves the existing data unchanged.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    batch_size: int = 10_000

    def replace_table(self, table: ServingTable, df: DataFrame) -> None:
        """Create the table if it does not exist, and replace all its rows."""
        with self._swap_in({table: df}) as connection:
            _execute(connection, f"DELETE FROM {table.name}")

    def replace_models(self, loads: TableLoads, model_names: Collection[str]) -> None:
        """Atomically replace the named models' rows across tables, leaving other rows unchanged."""
        with self._swap_in(loads) as connection:
            for table in loads:
                for name in model_names:
                    _execute(
                        connection,
                        f'DELETE FROM {table.name} WHERE "{MODEL}" = ?',
                        name,
                    )

    def read(self, table: ServingTable) -> DataFrame:
        """Read a serving table, using parallel range partitions if its last key is numeric."""
        reader = self.spark.read.option("fetchsize", self.batch_size)
        column = table.key[-1]
        if table.schema[column].dataType.simpleString() in _NUMBER_TYPES:
            bounds_sql = f'SELECT MIN("{column}") AS "low", MAX("{column}") AS "high" FROM {table.name}'
            low, high = self.query(bounds_sql).fillna(0).first()
            reader = reader.options(
                partitionColumn=column, numPartitions=self.max_connections
            )
            reader = reader.options(lowerBound=low, upperBound=high)
        return reader.jdbc(self.url, table.name, properties=dict(self.properties))

    def column_types(self, table: ServingTable) -> dict[str, str]:
        """Map quoted column names to database types. Oversized strings are rejected on write."""
        text_type = f"VARCHAR({self._text_limit})" if self._text_limit else "TEXT"
        types = {**_NUMBER_TYPES, "string": text_type}
        return {f'"{f.name}"': types[f.dataType.simpleString()] for f in table.schema}

    def query(self, sql: str) -> DataFrame:
        """Push a SQL query down to the database and return the result."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=dict(self.properties)
        )

    @property
    def _text_limit(self) -> int | None:
        return None if self.url.startswith(_POSTGRES_URL_PREFIX) else MAX_VARCHAR

    @contextmanager
    def _swap_in(self, loads: TableLoads) -> Iterator[JavaObject]:
        """Stage the rows, then run the caller's deletes and insert the rows in one transaction."""
        staging = {table: f"{table.name}_{uuid.uuid4().hex[:12]}" for table in loads}
        try:
            for table, df in loads.items():
                self._stage(df.select(*table.schema.names), staging[table])
            with self._transaction(loads) as connection:
                yield connection
                for table in loads:
                    _execute(
                        connection,
                        _copy_sql(table, self.column_types(table), staging[table]),
                    )
        finally:
            with closing(self._connect()) as connection:
                for name in staging.values():
                    if _has_table(connection, name):
                        _execute(connection, f"DROP TABLE {name}")

    def _stage(self, df: DataFrame, name: str) -> None:
        if self._text_limit:
            df = _enforce_max_text_length(df, self._text_limit)
        # Shuffle first so the writer's partition limit doesn't reduce upstream parallelism.
        writer = df.hint("rebalance").write
        writer = writer.options(
            numPartitions=self.max_connections, batchsize=self.batch_size
        )
        writer.jdbc(self.url, name, properties=dict(self.properties))

    @contextmanager
    def _transaction(self, tables: Collection[ServingTable]) -> Iterator[JavaObject]:
        with closing(self._connect()) as connection:
            for table in tables:
                if not _has_table(connection, table.name):
                    _execute(connection, _create_sql(table, self.column_types(table)))
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


ServingStore = FolderStore | DatabaseStore


def open_store(spark: SparkSession, target: str) -> ServingStore:
    """Return a database store for a ``jdbc:`` URL, or a Parquet store for any other path."""
    if target.startswith("jdbc:"):
        return configured_database(spark, target)
    return FolderStore(spark, target)


def configured_database(spark: SparkSession, url: str | None = None) -> DatabaseStore:
    """Build a database store from ``spark.staycast.jdbc.url``, ``.user`` and ``.password``."""
    settings = {
        name: spark.conf.get(_JDBC_CONFIG_PREFIX + name, None)
        for name in ("user", "password")
    }
    url = (
        url
        or spark.conf.get(_JDBC_CONFIG_PREFIX + "url", None)
        or _embedded_database_url(spark)
    )
    return DatabaseStore(
        spark, url, {name: value for name, value in settings.items() if value}
    )


def _embedded_database_url(spark: SparkSession) -> str:
    """Return the URL of a new, process-local Derby database in scratch space, for development."""
    folder = urlparse(new_folder(spark, "database"), scheme="file")
    if (
        spark.sparkContext.master.partition("[")[0] != "local"
        or folder.scheme != "file"
    ):
        raise StaycastError(
            f"set {_JDBC_CONFIG_PREFIX}url to a database that executors can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder.path}.log")
    return f"jdbc:derby:{folder.path};create=true"
