"""Cohort selection and reproducible splits.

An admission-stay pair is excluded from the intensive-care cohort when the death
time precedes the admission, there is no stay, the stay lasted at most four hours,
the patient was under 20 at admission to the unit, or the diagnosis mentions a
transplant or burns.  The eligible stays are then split by a hash of the stay key,
so the populations never change when the job is rerun or repartitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.dates import calendar_years
from wardlight.functions.hashing import mixed_hash, stable_bucket, stable_bucket_sql

STAY_KEYS = ["subject_id", "hadm_id", "icustay_id"]
EXCLUSION_COLUMNS = ["excl_death_prior", "excl_no_icu", "excl_4hr_stay", "excl_age",
                     "excl_transplant", "excl_burns"]
SPLIT_SEED = 18
SPLIT_BUCKETS = 65536
COHORT_PERMILLE = 600
MIN_AGE_YEARS = 20
SHORT_STAY_DAYS = 4.0 / 24


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def exclusion_flags(admissions: DataFrame, icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per admission and each of its stays with the six exclusion flags (1/0).

    Admissions are left-joined to stays on ``hadm_id`` and to patients on
    ``subject_id``; an admission without a stay keeps one row with a null stay id.
    Any comparison with a null is 0.
    """
    a = admissions.select("subject_id", "hadm_id", "admittime", "deathtime", "diagnosis")
    i = icustays.select("hadm_id", "icustay_id", "intime", "los")
    p = patients.select("subject_id", "dob")
    j = a.join(i, "hadm_id", "left").join(p, "subject_id", "left")
    return j.select(
        "subject_id", "hadm_id", "icustay_id",
        _flag(F.col("deathtime") < F.col("admittime")).alias("excl_death_prior"),
        _flag(F.col("icustay_id").isNull()).alias("excl_no_icu"),
        _flag(F.col("los") <= F.lit(SHORT_STAY_DAYS)).alias("excl_4hr_stay"),
        _flag(calendar_years("intime", "dob") < MIN_AGE_YEARS).alias("excl_age"),
        _flag(F.col("diagnosis").contains("TRANSPLANT")).alias("excl_transplant"),
        _flag(F.col("diagnosis").contains("BURN")).alias("excl_burns"),
    )


def eligible_stays(flags: DataFrame) -> DataFrame:
    """Stays whose six exclusion flags are all 0: (subject_id, hadm_id, icustay_id)."""
    keep = F.lit(True)
    for c in EXCLUSION_COLUMNS:
        keep = keep & (F.col(c) == 0)
    return flags.filter(keep).select(*STAY_KEYS)


def cohort_split(eligible: DataFrame, seed: int = SPLIT_SEED, cohort_permille: int = COHORT_PERMILLE) -> DataFrame:
    """Label each eligible stay 'cohort' (about 60%) or 'hold_out' by a stable hash of its id."""
    return eligible.select(
        *STAY_KEYS,
        F.when(stable_bucket("icustay_id", seed) < cohort_permille, F.lit("cohort"))
        .otherwise(F.lit("hold_out")).alias("population"),
    )


def population(split: DataFrame, name: str) -> DataFrame:
    """The stays of one population ('cohort' or 'hold_out') of :func:`cohort_split`."""
    return split.filter(F.col("population") == name).select(*STAY_KEYS)


def _bucket(seed: int, *keys: str) -> Column:
    return F.pmod(mixed_hash(seed, *keys), F.lit(SPLIT_BUCKETS)).cast("int")


def _bucket_cuts(counts: dict[int, int], shares: list[float]) -> list[int]:
    """First bucket beyond each share of the rows, from exact counts by bucket."""
    total, seen, cuts = sum(counts.values()), 0, [0] * len(shares)
    for bucket in sorted(counts):
        for i, share in enumerate(shares):
            if seen + counts[bucket] / 2 <= share * total:
                cuts[i] = bucket + 1
        seen += counts[bucket]
    return cuts


def stratified_split(labelled: DataFrame, label_col: str = "death_4_days", test_share: float = 0.25,
                     seed: int = SPLIT_SEED, key: str = "icustay_id") -> DataFrame:
    """Split stays into 'train' and 'test', the test part holding ``test_share`` of each label.

    A stay's bucket depends on the seed, its label and its key.  Stays are counted by bucket and the cut lies at a
    bucket's edge, so it is exact and the same on every run, whatever the partitioning.
    """
    h = labelled.select(key, label_col, _bucket(seed, label_col, key).alias("_b"))
    counts: dict = {}
    for label, bucket, n in h.groupBy(label_col, "_b").count().collect():  # at most SPLIT_BUCKETS rows a label
        counts.setdefault(label, {})[bucket] = n
    test = F.lit(False)
    for label, of_label in counts.items():
        test = test | (F.col(label_col).eqNullSafe(F.lit(label)) & (F.col("_b") < _bucket_cuts(of_label, [test_share])[0]))
    return h.select(key, label_col, F.when(test, "test").otherwise("train").alias("part"))


def cv_folds(labelled: DataFrame, folds: int = 6, seed: int = SPLIT_SEED, key: str = "icustay_id") -> DataFrame:
    """Assign each stay a fold in 0..folds-1, each holding one fold's share of the stays.

    Folds are ranges of hash buckets cut by exact counts, as in :func:`stratified_split`.
    """
    h = labelled.select(key, _bucket(seed, key).alias("_b"))
    counts = {r["_b"]: r["count"] for r in h.groupBy("_b").count().collect()}  # at most SPLIT_BUCKETS rows
    fold = F.lit(0)
    for cut in _bucket_cuts(counts, [i / folds for i in range(1, folds)]):
        fold = fold + F.when(F.col("_b") >= cut, 1).otherwise(0)
    return h.select(key, fold.cast("int").alias("fold"))


# Reference SQL (DuckDB) stating what the cohort operators return over the raw tables.
EXCLUSION_FLAGS_SQL = """
SELECT a.subject_id, a.hadm_id, i.icustay_id,
  CASE WHEN a.deathtime < a.admittime THEN 1 ELSE 0 END AS excl_death_prior,
  CASE WHEN i.icustay_id IS NULL THEN 1 ELSE 0 END AS excl_no_icu,
  CASE WHEN i.los <= 4.0 / 24 THEN 1 ELSE 0 END AS excl_4hr_stay,
  CASE WHEN date_part('year', age(i.intime, p.dob)) < 20 THEN 1 ELSE 0 END AS excl_age,
  CASE WHEN a.diagnosis LIKE '%TRANSPLANT%' THEN 1 ELSE 0 END AS excl_transplant,
  CASE WHEN a.diagnosis LIKE '%BURN%' THEN 1 ELSE 0 END AS excl_burns
FROM admissions a
LEFT JOIN icustays i ON i.hadm_id = a.hadm_id
LEFT JOIN patients p ON p.subject_id = a.subject_id
"""

ELIGIBLE_STAYS_SQL = f"""
SELECT subject_id, hadm_id, icustay_id FROM ({EXCLUSION_FLAGS_SQL}) f
WHERE excl_death_prior = 0 AND excl_no_icu = 0 AND excl_4hr_stay = 0 AND excl_age = 0
  AND excl_transplant = 0 AND excl_burns = 0
"""

COHORT_SPLIT_SQL = f"""
SELECT subject_id, hadm_id, icustay_id,
  CASE WHEN {stable_bucket_sql('icustay_id', SPLIT_SEED)} < {COHORT_PERMILLE} THEN 'cohort' ELSE 'hold_out' END
    AS population
FROM ({ELIGIBLE_STAYS_SQL}) e
"""

COHORT_STAYS_SQL = f"SELECT subject_id, hadm_id, icustay_id FROM ({COHORT_SPLIT_SQL}) s WHERE population = 'cohort'"
HOLD_OUT_STAYS_SQL = f"SELECT subject_id, hadm_id, icustay_id FROM ({COHORT_SPLIT_SQL}) s WHERE population = 'hold_out'"
