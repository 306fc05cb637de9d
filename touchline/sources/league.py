"""The League bundle: one lazily read DataFrame per stored table.

Tables live under one root folder as ``<root>/<table>.parquet`` (a file or a
folder of part files).  Every read applies the declared schema, so Parquet
scans prune columns and push filters from the start.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def table_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema, columns in declared order.

    ``root`` may hold plain files or folders partitioned by a column (as the
    curated copy stores ``season``); either way the columns come back in the
    declared order.
    """
    schema = schemas.ALL_TABLES[table]
    return spark.read.schema(schema).parquet(table_path(root, table)).select(*schema.fieldNames())


def check_schema(spark: SparkSession, root: str, table: str) -> None:
    """Compare the stored file schema with the declared one; raise on any gap.

    Extra stored columns are tolerated; a missing column or a different type
    is an error, in any part file of the table.
    """
    declared, path = schemas.ALL_TABLES[table], table_path(root, table)
    _compare(table, declared, spark.read.parquet(path))
    for file in _files_with_empty_columns(spark, declared, path):
        _compare(f"{table} ({file})", declared, spark.read.option("basePath", path).parquet(file))


def _files_with_empty_columns(spark: SparkSession, declared: StructType, path: str) -> list[str]:
    """Part files in which some declared column has no value at all, as if the file lacked it."""
    rows = spark.read.option("mergeSchema", "true").parquet(path)
    if len(rows.inputFiles()) < 2:
        return []
    filled = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in declared.fieldNames()])
    return [unquote(r["file"]) for r in filled.where(F.least(*declared.fieldNames()) == 0).select("file").collect()]


def _compare(table: str, declared: StructType, found: DataFrame) -> None:
    stored = {f.name: f.dataType for f in found.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


# Club-table size checks by (application, folder).  League folders are
# written once and never changed in place (workflows write new folders), so
# a folder's answer holds for the rest of the application.
_CLUB_SIZE_CHECKS: dict[tuple, int | None] = {}


class League:
    """The ten stored league tables, read lazily on first use.  Workflows return new bundles.

    ``clubs_side`` marks club-sized tables for broadcast once a bounded count
    has shown the club table to be small; the check runs once per bundle, or
    once per folder for bundles read with ``read_league``.
    """

    def __init__(self, _size_key: tuple | None = None, **tables: "DataFrame | Callable[[], DataFrame]"):
        missing = set(schemas.LEAGUE_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._tables = dict(tables)
        self._size_key = _size_key
        self._clubs: int | None = None
        self._clubs_checked = bool(_size_key) and _size_key in _CLUB_SIZE_CHECKS
        if self._clubs_checked:
            self._clubs = _CLUB_SIZE_CHECKS[_size_key]

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("_tables", {})
        if name not in tables:
            raise AttributeError(name)
        value = tables[name]
        if not isinstance(value, DataFrame):
            value = tables[name] = value()
        return value

    def replace(self, **tables: DataFrame) -> "League":
        keep = "team" not in tables
        new = League(_size_key=self._size_key if keep else None, **{**self._tables, **tables})
        if keep:
            new._clubs, new._clubs_checked = self._clubs, self._clubs_checked
        return new

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.LEAGUE_TABLES}

    def club_count(self) -> int | None:
        """Number of clubs when the club table is small enough to broadcast, else None."""
        if not self._clubs_checked:
            from touchline.operators.joins import BROADCAST_ROW_LIMIT

            n = self.team.limit(BROADCAST_ROW_LIMIT + 1).count()
            self._clubs = n if n <= BROADCAST_ROW_LIMIT else None
            self._clubs_checked = True
            if self._size_key:
                _CLUB_SIZE_CHECKS[self._size_key] = self._clubs
        return self._clubs

    def clubs_side(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df``, a table with at most one row per club, when the club table is small."""
        return F.broadcast(df) if self.club_count() is not None else df


# Text columns that name a club or a position and are compared across tables.
NAME_COLUMNS = {"team": ("name",), "offer": ("team_name",), "player": ("position",)}


def read_league(spark: SparkSession, root: str, name_collation: str | None = None) -> League:
    """Read the stored league tables under ``root``, each on first use.

    Club names and positions compare exactly by default.  ``name_collation``
    (for example ``"UTF8_LCASE_RTRIM"``, ignoring case and trailing spaces as
    a lenient database collation would) is applied to those columns, and every
    join and filter on them follows it.  Club names that differ only in case
    then match more than one club.
    """

    def scan(name: str) -> DataFrame:
        df = table_scan(spark, root, name)
        if name_collation:
            for col in NAME_COLUMNS.get(name, ()):
                df = df.withColumn(col, F.collate(F.col(col), name_collation))
        return df

    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    return League(_size_key=key, **{name: (lambda name=name: scan(name)) for name in schemas.LEAGUE_TABLES})


def read_forms(spark: SparkSession, root: str) -> DataFrame:
    return table_scan(spark, root, "form_request")


def read_stat_lines(spark: SparkSession, root: str) -> DataFrame:
    return table_scan(spark, root, "stat_line")
