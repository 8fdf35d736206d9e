"""Readers for the raw extracts and writers for derived tables.

Readers apply the declared schemas and turn floating-point NaN into SQL NULL, so
that a missing measurement can never compare as larger than a limit (Spark
orders NaN above every number).  Event tables keep their NaN for the operators on
them to drop, so that limits on their values reach the parquet scan.  Writers always overwrite: rerunning a job
replaces its output instead of appending a second copy.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlight.sources.schemas import SCHEMAS


def _nan_to_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles})


#: Read as they are: their values are filtered first, and only filters on stored columns reach the parquet scan.
EVENT_TABLES = ("labevents", "chartevents")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema; NaN becomes NULL, except in event tables."""
    path = os.path.join(folder, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    table = reader.parquet(path)
    return table if name in EVENT_TABLES else _nan_to_null(table)


@dataclass
class ClinicalTables:
    """Lazily read raw tables of one extract folder.

    Each attribute is a DataFrame over the raw parquet file; nothing is read until
    a job runs an action, and Catalyst prunes columns and pushes filters into the scan.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @cached_property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @cached_property
    def icustays(self) -> DataFrame:
        return self.table("icustays")

    @cached_property
    def labevents(self) -> DataFrame:
        return self.table("labevents")

    @cached_property
    def chartevents(self) -> DataFrame:
        return self.table("chartevents")

    @cached_property
    def noteevents(self) -> DataFrame:
        return self.table("noteevents")

    @cached_property
    def d_items(self) -> DataFrame:
        return self.table("d_items")


def _dealt(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Bring the rows of each partition value together; adaptive execution splits large values and joins small ones."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions: bool = False) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing what is there, and return the stored table.

    With ``replace_partitions`` only the partitions present in ``df`` are replaced.
    """
    writer = _dealt(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if replace_partitions else "static")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              replace_partitions: bool = False) -> None:
    """Write ``df`` as CSV files with a header line.

    With ``replace_partitions`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so rerunning a part of the data rewrites its partitions alone.
    """
    writer = _dealt(df, partition_by).write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def replace_rows(fresh: DataFrame, path: str, replaced: Column, partition: str, values: list) -> DataFrame:
    """Put ``fresh`` in the place of the ``replaced`` rows of the table at ``path``, which is partitioned by ``partition``.

    ``values`` names the partitions that hold the replaced and the fresh rows.  Their other rows are read and written
    again; all other partitions stay as they are.  A partition whose last row goes keeps it until the table is written
    anew.  Returns the changed partitions.
    """
    inside = F.col(partition).isin(values)
    stored = fresh.sparkSession.read.parquet(path)
    others = stored.filter(inside & ~F.coalesce(replaced, F.lit(False)))
    # Spark puts the new files in place only after all rows have been read.
    return write_table(others.unionByName(fresh), path, [partition], replace_partitions=True).filter(inside)
