"""Admission-level features, readmission flags and descriptive aggregates.

Per-person orderings use windows partitioned by ``subject_id`` (a person has a
handful of admissions), never a self-join.  Aggregates are single
``groupBy`` passes with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.codes import CHRONIC_FLAGS
from wardlight.functions.dates import age_years_fraction, whole_days
from wardlight.functions.sql import age_sql, whole_days_sql

READMIT_DAYS = 30
DEATH_HORIZON_DAYS = 4


def readmission_flags(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions with ``readmit_thirty`` added, following the source rule as written.

    Admissions of a known person are ranked by admittime descending with gaps for
    ties.  An admission pairs with the admissions ranked exactly one below it; the
    flag is 1 when whole days of its own discharge minus the paired admission's
    start are at most 30.  That rank exists only when the admission's own time is
    not tied, and then the pair is the next earlier admit time, so a window
    ``lead`` over the descending order gives it.  Persons missing from
    ``patients`` get null.
    """
    known = patients.select("subject_id").distinct().withColumn("_known", F.lit(True))
    a = admissions.join(known, "subject_id", "left")
    desc = Window.partitionBy("subject_id").orderBy(F.col("admittime").desc())
    tie = Window.partitionBy("subject_id", "admittime")
    nxt = F.lead("admittime").over(desc)
    paired_days = whole_days(F.col("dischtime"), nxt)
    flag = (F.when(~F.col("_known").eqNullSafe(True), F.lit(None).cast("int"))
            .when((F.count(F.lit(1)).over(tie) == 1) & nxt.isNotNull() & (paired_days <= READMIT_DAYS), 1)
            .otherwise(0))
    return a.select(*admissions.columns, flag.alias("readmit_thirty"))


def readmission_gap(admissions: DataFrame) -> DataFrame:
    """Clinical 30-day readmission: admission starts within 30 whole days of the previous discharge."""
    w = Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")
    prev_hadm = F.lag("hadm_id").over(w)
    gap = whole_days(F.col("admittime"), F.lag("dischtime").over(w))
    return admissions.select(
        "hadm_id", "subject_id",
        prev_hadm.alias("previous_hadm_id"),
        gap.cast("int").alias("gap_days"),
        F.when(prev_hadm.isNull(), 0).when(gap <= READMIT_DAYS, 1).otherwise(0).alias("readmit_thirty"),
    )


def relig_group(religion: F.Column) -> F.Column:
    """Religion recoded to RELIGIOUS_NO_MED / RELIGIOUS_NOT_SPEC / RELIGIOUS."""
    return (F.when((religion == "CHRISTIAN SCIENTIST") | religion.startswith("JEHOVA"), "RELIGIOUS_NO_MED")
            .when(religion.isNull() | religion.isin("NOT SPECIFIED", "UNOBTAINABLE"), "RELIGIOUS_NOT_SPEC")
            .otherwise("RELIGIOUS"))


def marital_group(marital: F.Column) -> F.Column:
    """Marital status recoded to PARTNERED / SINGLE / WIDOWED / OTHER."""
    return (F.when(marital.isin("MARRIED", "LIFE PARTNER"), "PARTNERED")
            .when(marital == "SINGLE", "SINGLE")
            .when(marital == "WIDOWED", "WIDOWED")
            .otherwise("OTHER"))


def chronic_flag_columns(diagnosis: F.Column) -> list[F.Column]:
    """The six chronic-condition flags from case-sensitive diagnosis fragments; null is 0."""
    out = []
    for name, fragments in CHRONIC_FLAGS.items():
        cond = F.lit(False)
        for frag in fragments:
            cond = cond | diagnosis.contains(frag)
        out.append(F.when(cond, 1).otherwise(0).alias(name))
    return out


def admission_features(admissions_flagged: DataFrame, patients: DataFrame, icustays: DataFrame,
                       stays: DataFrame) -> DataFrame:
    """Per-stay demographic, admission, chronic-condition and outcome features.

    ``admissions_flagged`` carries ``readmit_thirty`` (:func:`readmission_flags`);
    ``stays`` is the population, e.g. the eligible stays.
    """
    s = stays.select("subject_id", "hadm_id", "icustay_id")
    i = icustays.select("icustay_id", "first_careunit")
    a = admissions_flagged.select("subject_id", "hadm_id", "admittime", "dischtime", "admission_type",
                                  "insurance", "religion", "marital_status", "diagnosis", "readmit_thirty")
    p = patients.select("subject_id", "gender", "dob", "dod")
    j = s.join(a, ["subject_id", "hadm_id"]).join(p, "subject_id", "left").join(i, "icustay_id")
    death_days = whole_days(F.col("dod"), F.col("dischtime"))
    return j.select(
        "subject_id", "hadm_id", "icustay_id",
        age_years_fraction("admittime", "dob").alias("age_"),
        F.when(F.col("gender") == "M", 1).otherwise(0).alias("gender"),
        F.month("admittime").alias("admit_time_m"),
        "admission_type", "first_careunit", "insurance",
        relig_group(F.col("religion")).alias("relig"),
        marital_group(F.col("marital_status")).alias("marital"),
        F.col("readmit_thirty").cast("int").alias("readmit_thirty"),
        *chronic_flag_columns(F.col("diagnosis")),
        F.when(death_days < DEATH_HORIZON_DAYS, 1).otherwise(0).alias("death_4_days"),
    )


def _death_rate(grouped) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("admissions"),
                       F.sum("death_in_hosp").cast("long").alias("deaths")) \
        .withColumn("death_rate", F.col("deaths") / F.col("admissions"))


def _with_death(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    a = admissions.join(patients.select("subject_id", "dob"), "subject_id")
    return a.withColumn("death_in_hosp", F.when(F.col("deathtime").isNotNull(), 1).otherwise(0))


def mortality_by_month(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions, in-hospital deaths and death rate per admission month (1-12)."""
    d = _with_death(admissions, patients).withColumn("month", F.month("admittime"))
    return _death_rate(d.groupBy("month")).select("month", "admissions", "deaths", "death_rate")


def mortality_by_year_month(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions, in-hospital deaths and death rate per 'yyyy-MM' of admission."""
    d = _with_death(admissions, patients).withColumn("year_month", F.date_format("admittime", "yyyy-MM"))
    return _death_rate(d.groupBy("year_month")).select("year_month", "admissions", "deaths", "death_rate")


def mortality_by_age_band(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions, in-hospital deaths and death rate per decade of (capped) age at admission."""
    d = _with_death(admissions, patients).withColumn(
        "age_deci", (age_years_fraction("admittime", "dob") / 10).cast("int"))
    return _death_rate(d.groupBy("age_deci")).select("age_deci", "admissions", "deaths", "death_rate")


def los_table(admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Intensive-care length of stay rounded to whole days and hospital stay in truncated whole days."""
    j = icustays.select("subject_id", "hadm_id", "icustay_id", "los").join(
        admissions.select("hadm_id", "admittime", "dischtime"), "hadm_id")
    return j.select("subject_id", "hadm_id", "icustay_id",
                    F.round("los", 0).alias("icu_los_days"),
                    whole_days("dischtime", "admittime").cast("int").alias("hosp_los_days"))


def los_histogram(los: DataFrame, bins: int = 39) -> DataFrame:
    """Counts of stays per one-day bin 0..bins-1 for ICU and hospital stay lengths.

    Bin b holds b <= v < b + 1; the last bin also holds v = bins.  Values outside
    [0, bins] or null are left out.  Every (kind, bin) appears, empty ones with 0.
    """
    spark = los.sparkSession
    long_form = los.select(F.explode(F.array(
        F.struct(F.lit("icu").alias("kind"), F.col("icu_los_days").cast("double").alias("v")),
        F.struct(F.lit("hospital").alias("kind"), F.col("hosp_los_days").cast("double").alias("v")),
    )).alias("x")).select("x.kind", "x.v")
    binned = (long_form.filter((F.col("v") >= 0) & (F.col("v") <= bins))
              .withColumn("bin_start", F.least(F.floor("v"), F.lit(bins - 1)).cast("int"))
              .groupBy("kind", "bin_start").agg(F.count(F.lit(1)).alias("stays")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin_start")).select(
        F.explode(F.array(F.lit("icu"), F.lit("hospital"))).alias("kind"), "bin_start")
    return (grid.join(binned, ["kind", "bin_start"], "left")
            .select("kind", "bin_start", F.coalesce("stays", F.lit(0)).cast("long").alias("stays")))


PROFILE_ACCURACY = 10000


def numeric_profile(df: DataFrame, columns: list[str], name_col: str = "column") -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max of each column.

    All statistics come from one aggregate pass; the single result row is turned
    into one row per column with ``stack``.  Quartiles come from the mergeable
    percentile sketch (rank error below 1 / 10,000 of the count).
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], PROFILE_ACCURACY).alias(f"{c}__q")]
    row = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__q`[0], `{c}__q`[1], `{c}__q`[2], `{c}__max`"
        for c in columns)
    stacked = row.selectExpr(
        f"stack({len(columns)}, {parts}) as ({name_col}, n, mean, stddev, min, p25, p50, p75, max)")
    return stacked.select(name_col, F.col("n").cast("long").alias("n"),
                          *[F.col(c).cast("double").alias(c) for c in ["mean", "stddev", "min", "p25", "p50",
                                                                       "p75", "max"]])


def table_profile(features: DataFrame, exclude: tuple[str, ...] = ("subject_id", "hadm_id", "icustay_id")) -> DataFrame:
    """Profile of every numeric non-id column of a feature table."""
    numeric = [f.name for f in features.schema.fields
               if f.name not in exclude and f.dataType.typeName() in ("integer", "long", "double", "float", "short")]
    return numeric_profile(features, numeric)


# Reference SQL (DuckDB) stating what the admission operators return over the raw tables.
READMISSION_FLAGS_SQL = f"""
WITH ranked AS (
  SELECT hadm_id, subject_id, admittime, dischtime,
         rank() OVER (PARTITION BY subject_id ORDER BY admittime DESC) AS rk
  FROM admissions WHERE subject_id IN (SELECT subject_id FROM patients)
), paired AS (
  SELECT r1.hadm_id,
         max(CASE WHEN {whole_days_sql('r1.dischtime', 'r2.admittime')} <= {READMIT_DAYS} THEN 1 ELSE 0 END) AS flag
  FROM ranked r1 JOIN ranked r2 ON r2.subject_id = r1.subject_id AND r2.rk = r1.rk + 1
  GROUP BY r1.hadm_id
)
SELECT a.*,
  CAST(CASE WHEN a.subject_id NOT IN (SELECT subject_id FROM patients) THEN NULL
            ELSE coalesce(p.flag, 0) END AS INTEGER) AS readmit_thirty
FROM admissions a LEFT JOIN paired p ON p.hadm_id = a.hadm_id
"""

READMISSION_GAP_SQL = f"""
WITH o AS (
  SELECT hadm_id, subject_id, admittime,
    lag(hadm_id) OVER w AS previous_hadm_id, lag(dischtime) OVER w AS prev_disch
  FROM admissions WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)
SELECT hadm_id, subject_id, previous_hadm_id,
  {whole_days_sql('admittime', 'prev_disch')} AS gap_days,
  CASE WHEN previous_hadm_id IS NULL THEN 0
       WHEN {whole_days_sql('admittime', 'prev_disch')} <= {READMIT_DAYS} THEN 1 ELSE 0 END AS readmit_thirty
FROM o
"""


def _chronic_sql(diagnosis: str) -> str:
    parts = []
    for name, fragments in CHRONIC_FLAGS.items():
        cond = " OR ".join(f"{diagnosis} LIKE '%{f}%'" for f in fragments)
        parts.append(f"CASE WHEN {cond} THEN 1 ELSE 0 END AS {name}")
    return ",\n  ".join(parts)


def admission_features_sql(stays_sql: str) -> str:
    """Admission features of the stays returned by ``stays_sql``."""
    return f"""
SELECT s.subject_id, s.hadm_id, s.icustay_id,
  {age_sql('a.admittime', 'p.dob')} AS age_,
  CASE WHEN p.gender = 'M' THEN 1 ELSE 0 END AS gender,
  CAST(month(a.admittime) AS INTEGER) AS admit_time_m,
  a.admission_type, i.first_careunit, a.insurance,
  CASE WHEN a.religion = 'CHRISTIAN SCIENTIST' OR a.religion LIKE 'JEHOVA%' THEN 'RELIGIOUS_NO_MED'
       WHEN a.religion IS NULL OR a.religion IN ('NOT SPECIFIED', 'UNOBTAINABLE') THEN 'RELIGIOUS_NOT_SPEC'
       ELSE 'RELIGIOUS' END AS relig,
  CASE WHEN a.marital_status IN ('MARRIED', 'LIFE PARTNER') THEN 'PARTNERED'
       WHEN a.marital_status = 'SINGLE' THEN 'SINGLE'
       WHEN a.marital_status = 'WIDOWED' THEN 'WIDOWED' ELSE 'OTHER' END AS marital,
  a.readmit_thirty,
  {_chronic_sql('a.diagnosis')},
  CASE WHEN {whole_days_sql('p.dod', 'a.dischtime')} < {DEATH_HORIZON_DAYS} THEN 1 ELSE 0 END AS death_4_days
FROM ({stays_sql}) s
JOIN ({READMISSION_FLAGS_SQL}) a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
LEFT JOIN patients p ON p.subject_id = s.subject_id
JOIN icustays i ON i.icustay_id = s.icustay_id
"""


def _death_rate_sql(key_expr: str, key: str) -> str:
    return f"""
SELECT {key_expr} AS {key}, count(*) AS admissions,
  CAST(sum(CASE WHEN a.deathtime IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS deaths,
  CAST(sum(CASE WHEN a.deathtime IS NOT NULL THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS death_rate
FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
GROUP BY 1
"""


MORTALITY_BY_MONTH_SQL = _death_rate_sql("CAST(month(a.admittime) AS INTEGER)", "month")
MORTALITY_BY_YEAR_MONTH_SQL = _death_rate_sql("strftime(a.admittime, '%Y-%m')", "year_month")
MORTALITY_BY_AGE_BAND_SQL = _death_rate_sql(f"CAST(trunc({age_sql('a.admittime', 'p.dob')} / 10) AS INTEGER)",
                                            "age_deci")

LOS_TABLE_SQL = f"""
SELECT i.subject_id, i.hadm_id, i.icustay_id, round(i.los, 0) AS icu_los_days,
  {whole_days_sql('a.dischtime', 'a.admittime')} AS hosp_los_days
FROM icustays i JOIN admissions a ON a.hadm_id = i.hadm_id
"""

LOS_HISTOGRAM_SQL = f"""
WITH v AS (
  SELECT 'icu' AS kind, CAST(icu_los_days AS DOUBLE) AS v FROM ({LOS_TABLE_SQL}) l
  UNION ALL SELECT 'hospital', CAST(hosp_los_days AS DOUBLE) FROM ({LOS_TABLE_SQL}) l
), grid AS (
  SELECT k.kind, CAST(b.b AS INTEGER) AS bin_start
  FROM (VALUES ('icu'), ('hospital')) k(kind), range(0, 39) b(b)
)
SELECT g.kind, g.bin_start,
  count(v.v) AS stays
FROM grid g LEFT JOIN v ON v.kind = g.kind AND v.v >= 0 AND v.v <= 39
  AND (CASE WHEN v.v >= 38 THEN 38 ELSE CAST(floor(v.v) AS INTEGER) END) = g.bin_start
GROUP BY g.kind, g.bin_start
"""
