"""Daily per-stay vital maxima maintained continuously from arriving chart rows.

Chart rows are read as a file stream, matched to their stay (a stream-static
join to ``icustays``), reduced per micro-batch to daily maxima, and merged into
the output table.  The output table itself holds the state, by month, as a day has too few
stays to fill a file: each batch reads the stored rows of the months it touches, takes the
greater value per column, stores the merged months beside the query's checkpoint and only then
replaces just those month partitions (dynamic partition overwrite).  If the job dies while it
replaces them, the repeated batch finds the merged months and puts them in place, so no earlier
row is lost.

Because a maximum is idempotent, a repeated row, a row arriving days late, or a
micro-batch replayed after a crash all leave the result unchanged or move the
right day; the query's checkpoint keeps the source offsets, so a restart resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.codes import VITAL_LABELS
from wardlight.operators.events import vital_values
from wardlight.sources.schemas import CHARTEVENTS
from wardlight.sources.tables import path_exists, write_table

KEYS = ["subject_id", "hadm_id", "icustay_id", "chartdate"]


def _with_month(days: DataFrame) -> DataFrame:
    return days.withColumn("month", F.date_format("chartdate", "yyyy-MM"))


def _daily_max(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        *[F.round(F.max(F.when(F.col("label") == lab, F.col("value"))), 2).cast("double").alias(lab)
          for lab in VITAL_LABELS])


def match_stays(values: DataFrame, icustays: DataFrame) -> DataFrame:
    """Vital rows of a stay charted within [intime, outtime], with their chart date."""
    s = icustays.select("subject_id", "hadm_id", "icustay_id", "intime", "outtime")
    j = values.join(s, ["subject_id", "hadm_id", "icustay_id"])
    j = j.filter((F.col("charttime") >= F.col("intime")) & (F.col("charttime") <= F.col("outtime")))
    return j.withColumn("chartdate", F.to_date("charttime"))


def _is_merged(spark: SparkSession, merged_path: str, batch_id: int) -> bool:
    return path_exists(spark, f"{merged_path}/_SUCCESS") and not (
        spark.read.parquet(merged_path).filter(F.col("batch") == batch_id).isEmpty())


def merge_batch(batch: DataFrame, batch_id: int, output_path: str, merged_path: str) -> None:
    """Merge one micro-batch of matched rows into the output table, which is partitioned by month.

    ``merged_path`` keeps the merged months of the latest batch, for a repeat of that batch after a crash.
    """
    spark = batch.sparkSession
    if not _is_merged(spark, merged_path, batch_id):
        _merged_months(batch, output_path).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(merged_path)
    merged = spark.read.parquet(merged_path).drop("batch")
    write_table(_with_month(merged), output_path, ["month"], replace_partitions=True)


def _merged_months(batch: DataFrame, output_path: str) -> DataFrame:
    """All rows of the months that ``batch`` touches, old and new."""
    spark = batch.sparkSession
    fresh = _daily_max(batch)
    if path_exists(spark, output_path):
        months = _with_month(fresh).select("month").distinct()
        stored = spark.read.parquet(output_path).join(months, "month", "left_semi")
        both = stored.select(*KEYS, *VITAL_LABELS).unionByName(fresh)
        fresh = both.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in VITAL_LABELS])
    return fresh


def start_vitals_daily_stream(spark: SparkSession, source: str, icustays: DataFrame, output_path: str,
                              checkpoint_path: str, files_per_batch: int | None = None,
                              available_now: bool = True):
    """Start the stream over chart files at ``source`` (a folder or glob); returns the query.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(CHARTEVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = match_stays(vital_values(reader.parquet(source)), icustays)
    writer = (rows.writeStream.foreachBatch(lambda df, batch_id: merge_batch(
                  df, batch_id, output_path, f"{checkpoint_path}/merged"))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_vitals_daily(spark: SparkSession, output_path: str) -> DataFrame:
    """The maintained table in its column order."""
    return spark.read.parquet(output_path).select(*KEYS, *VITAL_LABELS)
