"""Model features: range scaling, cyclic month, age bands, chronic count, one-hot codes, model rows.

Every transform is a projection of column expressions.  Categories for the
one-hot codes are learned once from the training cohort and kept as a small
list (checked against a size bound) so that every later population, including
the daily panel, gets the same columns; a value never seen in training sets no
column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.codes import ENCODED_FIELDS, LAB_LABELS, NORMAL_RANGES, VITAL_LABELS
from wardlight.operators.events import LAB_EVENTS_CLEAN_SQL, VITAL_EVENTS_CLEAN_SQL, snapshot_wide_sql

SCALED_COLUMNS = LAB_LABELS + VITAL_LABELS
CHRONIC_COLUMNS = ["cirrhosis", "hiv", "immuno_def", "hep_fail", "blood_cncr", "metastatic_cncr"]


def range_distance(v: Column, lo: float, hi: float) -> Column:
    """Signed squared distance outside [lo, hi] in units of the range width; inside or null is 0."""
    width = hi - lo
    return (F.when(v.isNull(), F.lit(0.0))
            .when(v > hi, F.pow((v - hi) / width, 2))
            .when(v < lo, -F.pow((lo - v) / width, 2))
            .otherwise(F.lit(0.0))).cast("double")


def range_scaled(lab_wide: DataFrame, vital_wide: DataFrame,
                 ranges: dict[str, tuple[float, float]] = NORMAL_RANGES) -> DataFrame:
    """Snapshot labs joined left to vitals, each value replaced by its range distance."""
    j = lab_wide.join(vital_wide, ["subject_id", "hadm_id"], "left")
    return j.select("subject_id", "hadm_id",
                    *[range_distance(F.col(c), *ranges[c]).alias(c) for c in SCALED_COLUMNS])


def month_transform(month: Column) -> Column:
    """0.5 sin(t) * 0.5 cos(t) with t = (month + 1) * 2 pi / 18."""
    t = (month + 1) * (2 * math.pi / 18)
    return (F.lit(0.5) * F.sin(t) * (F.lit(0.5) * F.cos(t))).cast("double")


def month_cyclic(features: DataFrame) -> DataFrame:
    return features.select("icustay_id", "admit_time_m",
                           month_transform(F.col("admit_time_m")).alias("admit_month_transform"))


def age_decade(age: Column) -> Column:
    return (age / 10).cast("int")


def age_bands(features: DataFrame) -> DataFrame:
    return features.select("icustay_id", "age_", age_decade(F.col("age_")).alias("age_deci"))


def chronic_sum() -> Column:
    total = F.lit(0)
    for c in CHRONIC_COLUMNS:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total.cast("int")


def chronic_count(features: DataFrame) -> DataFrame:
    return features.select("icustay_id", chronic_sum().alias("chronic"))


def learn_categories(training: DataFrame, fields: list[str] = ENCODED_FIELDS) -> list[tuple[int, str, str]]:
    """Distinct non-null values of each field among training rows: [(field index, field, category)].

    The list is gathered to the driver like any fitted encoder's labels.
    """
    long_form = training.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(f).alias("field"), F.col(f).cast("string").alias("category"))
        for i, f in enumerate(fields)])).alias("x")).select("x.*").filter(F.col("category").isNotNull())
    rows = long_form.distinct().collect()
    return sorted((int(r["i"]), r["field"], r["category"]) for r in rows)


def feature_name(i: int, category: str) -> str:
    return f"x{i}_{category}"


def one_hot_columns(categories: list[tuple[int, str, str]]) -> list[tuple[str, Column]]:
    """(feature name, 0/1 column) per learned category, sorted by feature name."""
    cols = [(feature_name(i, cat), F.when(F.col(field) == F.lit(cat), 1).otherwise(0))
            for i, field, cat in categories]
    return sorted(cols, key=lambda x: x[0])


def one_hot_encoding(features: DataFrame, categories: list[tuple[int, str, str]]) -> DataFrame:
    """One row per stay and learned category: (icustay_id, feature, value 1/0)."""
    cols = one_hot_columns(categories)
    if not cols:
        return features.select("icustay_id", F.lit(None).cast("string").alias("feature"),
                               F.lit(None).cast("int").alias("value")).limit(0)
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), c.alias("value")) for n, c in cols])
    return features.select("icustay_id", F.explode(pairs).alias("x")).select(
        "icustay_id", "x.feature", F.col("x.value").cast("int").alias("value"))


def model_feature_columns(categories: list[tuple[int, str, str]]) -> list[tuple[str, Column]]:
    """Ordered (name, expression) pairs of the model features over a joined stay row."""
    out = [("gender", F.col("gender")), ("readmit_thirty", F.coalesce(F.col("readmit_thirty"), F.lit(0)))]
    out += one_hot_columns(categories)
    out += [("admit_month_transform", month_transform(F.col("admit_time_m"))),
            ("age_deci", age_decade(F.col("age_"))),
            ("chronic", chronic_sum())]
    out += [(c, F.coalesce(F.col(c), F.lit(0.0))) for c in SCALED_COLUMNS]
    out += [("top2", F.coalesce(F.col("top2"), F.lit(-1))), ("top1", F.coalesce(F.col("top1"), F.lit(-1)))]
    return out


def assemble(joined: DataFrame, columns: list[tuple[str, Column]], keys: list[str]) -> DataFrame:
    """Rows of ``keys``, ``features`` array<double> and the ``feature_names`` list."""
    names = [n for n, _ in columns]
    feats = F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for _, c in columns])
    return joined.select(*keys, feats.alias("features"),
                         F.array(*[F.lit(n) for n in names]).alias("feature_names"))


def model_table(features: DataFrame, scaled: DataFrame, topics: DataFrame,
                categories: list[tuple[int, str, str]]) -> DataFrame:
    """One labelled feature row per stay: stays of ``features`` joined left to scaled values and topics."""
    j = (features.join(scaled, ["subject_id", "hadm_id"], "left")
         .join(topics.select("subject_id", "hadm_id", "top1", "top2"), ["subject_id", "hadm_id"], "left")
         .withColumn("label", F.col("death_4_days").cast("int")))
    return assemble(j, model_feature_columns(categories), ["subject_id", "hadm_id", "icustay_id", "label"])


# Reference SQL (DuckDB) fragment: the range distance of one column.
def range_distance_sql(c: str, lo: float, hi: float) -> str:
    w = hi - lo
    return (f"CASE WHEN {c} IS NULL THEN 0.0 WHEN {c} > {hi} THEN pow(({c} - {hi}) / {w}, 2) "
            f"WHEN {c} < {lo} THEN -pow(({lo} - {c}) / {w}, 2) ELSE 0.0 END")


def _snapshot_admissions_sql(stays_sql: str) -> str:
    labs = snapshot_wide_sql(LAB_EVENTS_CLEAN_SQL, stays_sql, LAB_LABELS, "avg")
    vitals = snapshot_wide_sql(VITAL_EVENTS_CLEAN_SQL, stays_sql, VITAL_LABELS, "max")
    return f"""
SELECT l.*, {", ".join(f"v.{c}" for c in VITAL_LABELS)}
FROM ({labs}) l LEFT JOIN ({vitals}) v ON v.subject_id = l.subject_id AND v.hadm_id = l.hadm_id
"""


def range_scaled_sql(stays_sql: str, ranges: dict[str, tuple[float, float]] = NORMAL_RANGES) -> str:
    cols = ",\n  ".join(f"{range_distance_sql(c, *ranges[c])} AS {c}" for c in SCALED_COLUMNS)
    return f"SELECT subject_id, hadm_id,\n  {cols}\nFROM ({_snapshot_admissions_sql(stays_sql)}) w"


def month_transform_sql(month: str) -> str:
    t = f"(({month} + 1) * {2 * math.pi / 18!r})"
    return f"(0.5 * sin({t}) * (0.5 * cos({t})))"


def month_cyclic_sql(features_sql: str) -> str:
    return (f"SELECT icustay_id, admit_time_m, {month_transform_sql('admit_time_m')} AS admit_month_transform "
            f"FROM ({features_sql}) f")


def age_bands_sql(features_sql: str) -> str:
    return f"SELECT icustay_id, age_, CAST(trunc(age_ / 10) AS INTEGER) AS age_deci FROM ({features_sql}) f"


def chronic_count_sql(features_sql: str) -> str:
    total = " + ".join(f"coalesce({c}, 0)" for c in CHRONIC_COLUMNS)
    return f"SELECT icustay_id, CAST({total} AS INTEGER) AS chronic FROM ({features_sql}) f"


def one_hot_encoding_sql(training_sql: str, features_sql: str, fields: list[str] = ENCODED_FIELDS) -> str:
    """Categories learned from ``training_sql`` rows, applied to ``features_sql`` rows."""
    cats = "\n  UNION ".join(
        f"SELECT DISTINCT {i} AS i, CAST({f} AS VARCHAR) AS category FROM ({training_sql}) tr WHERE {f} IS NOT NULL"
        for i, f in enumerate(fields))
    pick = " ".join(f"WHEN {i} THEN CAST(f.{fld} AS VARCHAR)" for i, fld in enumerate(fields))
    return f"""
WITH cats AS (
  {cats}
)
SELECT f.icustay_id, 'x' || c.i || '_' || c.category AS feature,
  CASE WHEN (CASE c.i {pick} END) = c.category THEN 1 ELSE 0 END AS value
FROM ({features_sql}) f CROSS JOIN cats c
"""
