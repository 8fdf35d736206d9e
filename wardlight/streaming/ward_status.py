"""Latest condition and risk of every stay, kept up to date while laboratory, chart and note rows arrive.

The three event tables are read as one stream.  Each micro-batch

1. adds its rows to the table of arrived rows, by month of admission.  Readers count every row_id once, so a row that is
   delivered twice, or a batch that is repeated after a crash, does no harm;
2. works out the stays of the admissions it touches anew, from all their arrived rows.  So a late row changes its own day
   and all later ones, and the order of arrival has no influence;
3. replaces the rows of these stays in the status table, also by month of admission.

Each start gives stays without a row one, from what has arrived.  These are all stays at first, later stays that are new to
the extract, and those of a month that was lost because the job died while it replaced it.
A batch therefore reads and writes the months of the patients who are in the unit, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.codes import ECHO_ECG_CATEGORIES, LAB_CODES, VITAL_CODES
from wardlight.sources.schemas import SCHEMAS
from wardlight.sources.tables import ClinicalTables, path_exists, write_table

USED_ROWS = {
    "labevents": ("itemid", list(LAB_CODES)),
    "chartevents": ("itemid", list(VITAL_CODES)),
    "noteevents": ("category", ECHO_ECG_CATEGORIES),
}
_COLUMNS = ["row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime", "valuenum", "chartdate", "category",
            "iserror", "text"]


@dataclass
class ArrivedTables(ClinicalTables):
    """The tables of an extract; of the event tables only what has arrived for the ``stays``, admitted in ``months``."""

    arrived_path: str
    stays: DataFrame
    months: list[str]

    def table(self, name: str) -> DataFrame:
        if name not in USED_ROWS:
            return super().table(name)
        if not path_exists(self.spark, self.arrived_path):
            return self.spark.createDataFrame([], SCHEMAS[name])
        # Rows that came before their admission was known have no month.
        inside = F.col("month").isin(self.months) | F.col("month").isNull()
        rows = self.spark.read.parquet(self.arrived_path).filter((F.col("source") == name) & inside)
        return rows.select(_COLUMNS).join(self.stays.select("hadm_id"), "hadm_id", "left_semi")


def arriving_rows(spark: SparkSession, sources: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    """The used rows of all event tables as one stream; ``source`` names the table of each."""
    def stream(name: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        column, used = USED_ROWS[name]
        rows = reader.parquet(path).filter(F.col(column).isin(used) & F.col("hadm_id").isNotNull())
        return rows.select(F.lit(name).alias("source"), *[c for c in _COLUMNS if c in rows.columns])

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [stream(*s) for s in sources.items()])


def _months(stays: DataFrame) -> list[str]:
    return [r["month"] for r in stays.select("month").distinct().collect()]  # calendar months, however many stays


@dataclass
class WardStatus:
    """Where the status of the ``stays`` is kept, and how it is worked out.

    ``admissions`` has the ``month`` of each hadm_id, ``stays`` icustay_id, hadm_id and this month.  ``status_of`` takes
    tables and stays and returns one row for each stay, with icustay_id.
    """

    folder: str
    admissions: DataFrame
    stays: DataFrame
    status_of: Callable[[ClinicalTables, DataFrame], DataFrame]
    path: str

    def _at(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _status(self, stays: DataFrame, months: list[str]) -> DataFrame:
        tables = ArrivedTables(stays.sparkSession, self.folder, self._at("arrived"), stays, months)
        return self.status_of(tables, stays).join(stays.select("icustay_id", "month"), "icustay_id")

    def prepare(self) -> None:
        """Give every stay without a row one."""
        stays, stored = self.stays, path_exists(self.stays.sparkSession, self._at("table/_SUCCESS"))
        if stored:
            stays = stays.join(self.table(), "icustay_id", "left_anti")
        stays = write_table(stays, self._at("without_row"))
        months = _months(stays)
        if months or not stored:
            (self._status(stays, months).hint("rebalance", "month").write.mode("append" if stored else "overwrite")
             .partitionBy("month").parquet(self._at("table")))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of :func:`arriving_rows`."""
        # Without dealing, every task would write a file for each month.
        rows = batch.join(self.admissions, "hadm_id", "left").hint("rebalance", "source", "month")
        rows.write.mode("append").partitionBy("source", "month").parquet(self._at("arrived"))
        changed = write_table(self.stays.join(batch.select("hadm_id").distinct(), "hadm_id", "left_semi"), self._at("changed"))
        months = _months(changed)
        if months:
            stored = batch.sparkSession.read.parquet(self._at("table")).filter(F.col("month").isin(months))
            others = stored.join(changed.select("icustay_id"), "icustay_id", "left_anti")
            # Spark puts the new files in place only after all rows have been read.
            write_table(others.unionByName(self._status(changed, months)), self._at("table"), ["month"], replace_partitions=True)

    def start(self, sources: dict[str, str], files_per_batch: int | None = None, available_now: bool = True):
        """Start the stream over the files of each event table (folders or globs); returns the query.

        With ``available_now`` it takes in every file present and stops, otherwise it keeps running.  A restart goes on
        after the last finished batch.
        """
        self.prepare()
        rows = arriving_rows(self.stays.sparkSession, sources, files_per_batch)
        writer = rows.writeStream.foreachBatch(self.update).option("checkpointLocation", self._at("checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def table(self) -> DataFrame:
        return self.stays.sparkSession.read.parquet(self._at("table")).drop("month")
