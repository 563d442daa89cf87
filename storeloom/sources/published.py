"""Named tables that outlive the job that wrote them.

Each folder of exports has a database of its own in the session's catalog, so dashboards
and later jobs read ``fact_orders`` by name.  A table is written in full beside its old version, and
only then does its name point at the new one: readers see one complete version or the other, and a
job that stops half-way changes nothing.  Old versions stay in storage until whoever runs the warehouse expires them.

With a metastore the names hold across applications; Spark's built-in catalog keeps them for all sessions of one application.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


SLICE = "_slice"


def slice_of(key: str, slices: int) -> Column:
    """The slice in which rows with this ``key`` are stored."""
    return F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")


def in_slices(df: DataFrame, key: str, slices: int) -> DataFrame:
    """``df`` with the slice of each row, every slice in one task: work on ``key`` and writing then need no further shuffle."""
    return df.withColumn(SLICE, slice_of(key, slices)).repartitionById(slices, F.col(SLICE))


def _quoted(name: str) -> str:
    return f"`{name}`"


def database_of(source_dir: str, part: str = "") -> str:
    """Name of the database that belongs to a folder of exports."""
    source_dir = source_dir.rstrip("/")
    folder = re.sub(r"\W+", "_", os.path.basename(source_dir)).lower()
    return "_".join(filter(None, ["retail", folder, f"{zlib.crc32(source_dir.encode()):08x}", part]))


class Tables:
    """The published tables of one folder of exports; ``part`` sets up a separate database beside the main one."""

    def __init__(self, spark: SparkSession, source_dir: str, part: str = ""):
        self.spark = spark
        self.database = database_of(source_dir, part)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(self.database)}")
        self.location = spark.catalog.getDatabase(self.database).locationUri

    def name(self, table: str) -> str:
        return f"{_quoted(self.database)}.{_quoted(table)}"

    def has(self, *tables: str) -> bool:
        return all(self.spark.catalog.tableExists(self.name(t)) for t in tables)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def publish(self, tables: dict[str, DataFrame], buckets: dict[str, tuple[int, str]] | None = None) -> dict[str, DataFrame]:
        """Write ``tables`` as concurrent jobs, then point all their names at the new versions; the tables as published.

        A failed write leaves every name as it was.  ``buckets`` gives the number of buckets and the column for tables
        that are stored by hash of a key, so that joins and merges on it need no shuffle.
        """
        version, buckets = uuid.uuid4().hex, buckets or {}
        paths = {table: f"{self.location}/{table}/{version}" for table in tables}

        def write(table: str) -> None:
            if table not in buckets:
                return tables[table].write.parquet(paths[table])
            count, column = buckets[table]  # a bucketed table needs a name from the start
            tables[table].write.format("parquet").option("path", paths[table]).bucketBy(count, column).sortBy(column).saveAsTable(
                self.name(f"{table}_{version}"))

        try:
            with ThreadPoolExecutor(max_workers=len(tables)) as pool:
                list(pool.map(write, tables))
            for table, path in paths.items():
                self._point(table, path, f"{table}_{version}" if table in buckets else None)
        finally:
            for table in buckets:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(f'{table}_{version}')}")  # the name only; files stay
        return {table: self.read(table) for table in tables}

    def superseded(self, *tables: str) -> DataFrame:
        """``path, length`` of the files that earlier versions of ``tables`` left in storage."""
        current = [os.path.basename(self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)}").filter(
            "col_name = 'Location'").first()["data_type"]) for table in tables]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
            [f"{self.location}/{table}" for table in tables]).select("path", "length")  # the contents aren't read
        return files.filter(~F.element_at(F.split("path", "/"), -2).isin(current))

    def publish_slices(self, table: str, df: DataFrame, key: str, slices: int) -> None:
        """Store ``df`` in ``slices`` parts by hash of ``key``, which :meth:`replace_slices` can exchange one by one.

        Both methods write rows that come from :func:`in_slices` as they lie.
        """
        path = self._write_slices(table, df, key, slices)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != SLICE)
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({fields}, {SLICE} INT) USING parquet PARTITIONED BY ({SLICE}) "
                       f"LOCATION '{path}' TBLPROPERTIES ('slices' = '{slices}')")
        self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def slices(self, table: str) -> int:
        """Number of slices ``table`` was stored in."""
        return int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('slices')").first()["value"])

    def replace_slices(self, table: str, df: DataFrame, key: str) -> None:
        """Exchange the slices that ``df`` has rows of, given with all their rows; the files of others aren't touched."""
        path = self._write_slices(table, df, key, self.slices(table))
        stored = {r["partition"] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}
        written = self.spark.read.schema(f"_ int, {SLICE} int").parquet(path).inputFiles()
        for part in sorted({re.search(rf"{SLICE}=\d+", file)[0] for file in written}):
            change = "PARTITION ({0}) SET LOCATION '{1}/{0}'" if part in stored else "ADD PARTITION ({0}) LOCATION '{1}/{0}'"
            self.spark.sql(f"ALTER TABLE {self.name(table)} {change.format(part, path)}")
        self.spark.catalog.refreshTable(self.name(table))

    def _write_slices(self, table: str, df: DataFrame, key: str, slices: int) -> str:
        path = f"{self.location}/{table}/{uuid.uuid4().hex}"
        if SLICE not in df.columns:
            # rebalancing writes about one file a slice, but more for a slice that a hot key makes large
            df = df.withColumn(SLICE, slice_of(key, slices)).hint("rebalance", SLICE)
        df.write.partitionBy(SLICE).parquet(path)
        return path

    def _point(self, table: str, path: str, bucketed: str | None) -> None:
        layout = self._layout(bucketed) if bucketed else [
            (f.name, f.dataType.simpleString(), False) for f in self.spark.read.parquet(path).schema]
        if self.has(table) and self._layout(table) == layout:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.name(table))
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        if bucketed:
            self.spark.sql(f"ALTER TABLE {self.name(bucketed)} RENAME TO {self.name(table)}")
        else:
            self.spark.catalog.createTable(self.name(table), path=path, source="parquet")

    def _layout(self, table: str) -> list:
        return [(c.name, c.dataType, c.isBucket) for c in self.spark.catalog.listColumns(self.name(table))]
