"""A warehouse of typed Parquet tables in one namespace under a shared folder.

Two kinds of table are written:

* insert-only tables (dimensions loaded once per key, the booking fact): a load appends only
  rows whose key the table does not hold yet, so a rerun, or a run resumed after a stop,
  adds nothing twice;
* snapshot tables (upserted dimensions and facts): each merge writes a complete new version
  to a folder of its own, then records the folder in the table's ``_versions`` log. Readers
  see the newest recorded version, to which the catalog's table points, so what a stopped write leaves behind is never visible and
  never in the way of the next one, and no version is overwritten while it is being read;
* state tables (what streams merge into): Parquet partitioned by a hash of the key. A merge lets
  Spark replace only the partitions that hold a key of the batch. It is written aside first, so
  a merge that was stopped half way can be done again.

Quarantined rows go to ``<table>__quarantine`` with a ``reason`` column.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmine.session import Materialiser

_PLACE = T.StructType().add("state_row", "boolean").add("state_part", "integer")
_LOG = "version long, folder string"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


class Warehouse:
    """Tables of one warehouse, registered as ``<database>.<table>``.

    ``state_parts`` is the number of partitions of state tables, fixed for the life of a
    warehouse: choose it so that a partition of the largest one stays below some 100 MB.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, state_parts: int = 32):
        self.state_parts = state_parts
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _check_name(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    def path(self, table: str) -> str:
        return f"{self.root}/{_check_name(table)}"

    def qualified(self, table: str) -> str:
        return f"{self.database}.{_check_name(table)}"

    # ---- insert-only tables -------------------------------------------------------------

    def create_table(self, table: str, schema: T.StructType) -> None:
        """Create a typed Parquet table if it does not exist yet."""
        self._create(table, schema, self.path(table))

    def _create(self, table: str, schema: T.StructType, location: str) -> None:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({ddl}) USING parquet "
            f"LOCATION '{location}'"
        )

    def table(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def append_unseen(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key the table does not hold; the write is one Spark job."""
        current = self.table(table)
        target_cols = current.columns
        new = rows.join(current.select(*keys), list(keys), "left_anti")
        new.select(*target_cols).write.insertInto(self.qualified(table))
        self.spark.catalog.refreshTable(self.qualified(table))

    def quarantine(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Record quarantined rows once per key and reason."""
        name = f"{table}__quarantine"
        self.create_table(name, rows.schema)
        current = self.table(name)
        new = rows.join(current.select(*keys, "reason"), [*keys, "reason"], "left_anti")
        new.select(*current.columns).write.insertInto(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))

    # ---- snapshot tables ----------------------------------------------------------------

    def _log_path(self, table: str) -> str:
        return f"{self.path(table)}/_versions"

    def _log(self, table: str) -> DataFrame | None:
        """What has been recorded of a table: its versions, or None before the first write."""
        try:
            return self.spark.read.schema(_LOG).parquet(self._log_path(table))
        except Exception as exc:  # the log does not exist before the first snapshot
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _record(self, table: str, version: int, folder: str) -> None:
        row = self.spark.createDataFrame([(version, folder)], _LOG)
        row.coalesce(1).write.mode("append").parquet(self._log_path(table))

    def current_version(self, table: str) -> tuple[int, str] | None:
        """Number and folder of the newest recorded snapshot, or None before the first write."""
        log = self._log(table)
        newest = None if log is None else log.agg(F.max(F.struct("version", "folder"))).first()[0]
        return None if newest is None else tuple(newest)

    def snapshot(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest snapshot, or an empty frame of ``schema`` (None without one)."""
        version = self.current_version(table)
        if version is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.path(table)}/{version[1]}")

    def write_snapshot(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version, then record it; returns the new snapshot."""
        number = (self.current_version(table) or (0, ""))[0] + 1
        folder = f"snapshot-{number:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{self.path(table)}/{folder}")
        self._record(table, number, folder)
        # A typed catalog table whose location follows the newest snapshot.
        name, folder = self.qualified(table), f"{self.path(table)}/{folder}"
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        else:
            self._create(table, rows.schema, folder)
        return self.spark.read.parquet(folder)

    # ---- state tables -------------------------------------------------------------------

    def _part(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.state_parts)).cast("int").alias("state_part")

    def touched_parts(self, rows: DataFrame, keys: Sequence[str]) -> list[int]:
        """The partitions of a state table in which the keys of ``rows`` belong."""
        return sorted(r[0] for r in rows.select(self._part(keys)).distinct().collect())

    def state(self, table: str, schema: T.StructType, parts: Sequence[int] | None = None) -> DataFrame:
        """The rows of a state table, or of some of its partitions; empty before the first merge."""
        path, full = f"{self.path(table)}/state", T.StructType([*schema.fields, *_PLACE.fields])
        self.spark.createDataFrame([], full).write.mode("ignore").partitionBy("state_part").parquet(path)
        rows = self.spark.read.schema(full).parquet(path).filter("state_row")
        return (rows if parts is None else rows.filter(F.col("state_part").isin(list(parts)))).select(*schema.names)

    def write_state(self, table: str, rows: DataFrame, keys: Sequence[str], parts: Sequence[int]) -> None:
        """Replace the given partitions of a state table by ``rows``; all others stay as they are."""
        # A mark in each partition, so that one without rows is replaced as well.
        marks = self.spark.createDataFrame([(False, part) for part in parts], _PLACE)
        placed = rows.withColumns({"state_row": F.lit(True), "state_part": self._part(keys)})
        aside = Materialiser(self.spark, "state_merge")(placed.unionByName(marks, allowMissingColumns=True))
        out = aside.repartition("state_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        out.partitionBy("state_part").parquet(f"{self.path(table)}/state")

    def counts(self, tables: Sequence[str]) -> DataFrame:
        """Row counts of insert-only tables as ``(table_name, n_rows)``."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(t).alias("table_name"), "n_rows"
            )
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def profile(self, tables: Sequence[str]) -> DataFrame:
        """Type, rows, nulls and exact distinct values of every column of the catalog's tables."""
        parts = []
        for name in tables:
            rows = self.table(name)
            counts = [F.struct(F.count(c).alias("known"), F.count_distinct(c).alias("n_distinct")).alias(c) for c in rows.columns]
            facts = [
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col("_rows").alias("n_rows"),
                    (F.col("_rows") - F.col(f"`{f.name}`.known")).alias("n_nulls"),
                    F.col(f"`{f.name}`.n_distinct").alias("n_distinct"),
                )
                for f in rows.schema.fields
            ]
            one = rows.agg(F.count(F.lit(1)).alias("_rows"), *counts)
            parts.append(one.select(F.lit(name).alias("table_name"), F.explode(F.array(*facts)).alias("c")).select("table_name", "c.*"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
