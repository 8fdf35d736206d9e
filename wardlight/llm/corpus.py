"""What the corpus operators share: reading text tables, storing intermediate tables, words as bytes.

A document table has the columns ``doc_id`` and ``text``; others are ignored or passed on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.plans.workspace import shared_root


def corpus_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs at most one step, and lets Spark plan
    later joins with the real size.  The folder is new for each call and goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def folded_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 ``text``, A-Z in lower case, split at ASCII white space; none for null."""
    return text.lower().split() if text else []


def most_frequent(counted: DataFrame, at_most: int) -> DataFrame:
    """Rows of ``counted`` with the largest ``n``, at most so many, rows of about equal ``n`` all or none.

    The cut comes from a small histogram, so no task or driver has to hold and merge the leading rows of others.
    """
    level = F.floor(8 * F.log2("n"))
    total, lowest = 0, None
    for row in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > at_most:
            break
        lowest = row["level"]
    return counted.filter(level >= lowest) if lowest is not None else counted.limit(0)
