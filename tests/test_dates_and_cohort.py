"""Calendar arithmetic, exclusion rules, readmission rules and reproducible splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows, ts
from wardlight.functions.dates import age_years_fraction, calendar_months, calendar_years, whole_days
from wardlight.operators import admissions as adm
from wardlight.operators import cohort as coh
from wardlight.sources.schemas import ADMISSIONS, ICUSTAYS, PATIENTS


def _pair(spark, later, earlier):
    return spark.createDataFrame([(ts(later), ts(earlier))], "a timestamp_ntz, b timestamp_ntz")


def test_calendar_months_borrow_by_day_and_time(spark):
    cases = [
        ("2020-02-29 00:00", "2020-01-31 00:00", 0),   # month-end to month-end is not a whole month
        ("2020-03-31 00:00", "2020-01-31 00:00", 2),
        ("2020-02-15 09:59", "2020-01-15 10:00", 0),   # time of day counts
        ("2020-02-15 10:00", "2020-01-15 10:00", 1),
        ("2021-01-01 00:00", "2020-12-31 23:59", 0),
    ]
    for later, earlier, want in cases:
        got = _pair(spark, later, earlier).select(calendar_months("a", "b").alias("m")).first()["m"]
        assert got == want, (later, earlier)


def test_whole_days_truncates_toward_zero(spark):
    df = spark.createDataFrame([(ts("2020-01-01 00:00"), ts("2020-01-02 12:00")),
                                (ts("2020-01-05 23:00"), ts("2020-01-01 00:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [-1, 4]


def test_age_fraction_and_cap(spark):
    df = spark.createDataFrame([
        (ts("2100-07-10 00:00"), ts("2040-01-10 00:00")),   # 60 years 6 months -> 60.5
        (ts("2100-07-09 00:00"), ts("2040-01-10 00:00")),   # one day short: 60 years 5 months
        (ts("2100-07-10 00:00"), ts("1800-07-10 00:00")),   # shifted very old birth date -> cap
        (ts("2100-07-10 00:00"), ts("2010-07-10 00:00")),   # exactly 90 -> cap
    ], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(age_years_fraction("a", "b")).collect()]
    assert got == [60.5, 60.42, 91.4, 91.4]
    years = [r[0] for r in df.select(calendar_years("a", "b")).collect()]
    assert years == [60, 60, 300, 90]


def _tables(spark):
    patients = spark.createDataFrame([
        (1, "M", ts("2060-05-20 00:00"), None, 0),
        (2, "F", ts("2081-06-15 00:00"), ts("2101-06-20 00:00"), 1),
        (3, "M", ts("1800-01-01 00:00"), None, 0),
    ], PATIENTS)
    admissions = spark.createDataFrame([
        # hadm, subject, admit, disch, death, type, insurance, religion, marital, diagnosis, expire
        (10, 1, ts("2101-01-01 08:00"), ts("2101-01-10 08:00"), None, "EMERGENCY", "Medicare", None, "MARRIED",
         "SEPSIS;CIRRHOSIS", 0),
        (11, 2, ts("2101-06-01 08:00"), ts("2101-06-18 08:00"), None, "URGENT", "Private", "JEHOVAH'S WITNESS",
         None, "Burn Injury", 0),
        (12, 2, ts("2101-03-01 08:00"), ts("2101-03-05 08:00"), ts("2101-02-28 08:00"), "ELECTIVE", "Private",
         "CATHOLIC", "SINGLE", "LIVER TRANSPLANT", 1),
        (13, 3, ts("2101-02-01 08:00"), ts("2101-02-03 08:00"), None, "EMERGENCY", "Medicaid", "NOT SPECIFIED",
         "WIDOWED", "BURNS", 0),
        (14, 9, ts("2101-02-01 08:00"), ts("2101-02-03 08:00"), None, "EMERGENCY", "Medicaid", None, None, None, 0),
    ], ADMISSIONS)
    icustays = spark.createDataFrame([
        (100, 1, 10, "metavision", "MICU", "MICU", ts("2101-01-01 09:00"), ts("2101-01-03 09:00"), 2.0),
        (101, 1, 10, "metavision", "SICU", "SICU", ts("2101-01-05 09:00"), ts("2101-01-05 13:00"), 4.0 / 24),
        (102, 2, 11, "carevue", "CCU", "CCU", ts("2101-06-02 00:00"), ts("2101-06-12 00:00"), 10.0),
        (103, 3, 13, "carevue", "MICU", "MICU", ts("2101-02-01 09:00"), None, None),
        (104, 9, 14, "carevue", "MICU", "MICU", ts("2101-02-01 09:00"), ts("2101-02-02 09:00"), 1.0),
    ], ICUSTAYS)
    return patients, admissions, icustays


def test_exclusion_flags_rules(spark):
    patients, admissions, icustays = _tables(spark)
    flags = coh.exclusion_flags(admissions, icustays, patients)
    got = {(r["hadm_id"], r["icustay_id"]): tuple(r[c] for c in coh.EXCLUSION_COLUMNS) for r in flags.collect()}
    #                death, no_icu, 4hr, age, transplant, burns
    assert got[(10, 100)] == (0, 0, 0, 0, 0, 0)
    assert got[(10, 101)] == (0, 0, 1, 0, 0, 0)      # exactly 4 hours is excluded
    assert got[(11, 102)] == (0, 0, 0, 1, 0, 0)      # 19 years 11 months; 'Burn Injury' is not 'BURN'
    assert got[(12, None)] == (1, 1, 0, 0, 1, 0)     # death before admission, no stay, transplant
    assert got[(13, 103)] == (0, 0, 0, 0, 0, 1)      # null los gives 0; 300-year age is not excluded
    assert got[(14, 104)] == (0, 0, 0, 0, 0, 0)      # person missing from patients: age comparison is 0
    eligible = rows(coh.eligible_stays(flags), "icustay_id")
    assert eligible == [(100,), (104,)]


def test_admission_features_keep_stays_of_unknown_persons(spark):
    patients, admissions, icustays = _tables(spark)
    stays = coh.eligible_stays(coh.exclusion_flags(admissions, icustays, patients))
    feats = adm.admission_features(adm.readmission_flags(admissions, patients), patients, icustays, stays)
    got = {r["icustay_id"]: r for r in feats.collect()}
    assert set(got) == {100, 104}
    assert got[104]["age_"] is None and got[104]["gender"] == 0 and got[104]["readmit_thirty"] is None
    r = got[100]
    assert (r["age_"], r["gender"], r["admit_time_m"], r["relig"], r["marital"], r["cirrhosis"]) == \
        (40.58, 1, 1, "RELIGIOUS_NOT_SPEC", "PARTNERED", 1)


def test_readmission_as_written_with_tied_admit_times(spark):
    admissions = spark.createDataFrame([
        (1, 7, ts("2101-01-01 00:00"), ts("2101-01-05 00:00"), None, "E", "I", None, None, None, 0),
        (2, 7, ts("2101-01-20 00:00"), ts("2101-01-25 00:00"), None, "E", "I", None, None, None, 0),
        (3, 7, ts("2101-01-20 00:00"), ts("2101-03-10 00:00"), None, "E", "I", None, None, None, 0),
        (4, 7, ts("2101-04-01 00:00"), ts("2101-04-02 00:00"), None, "E", "I", None, None, None, 0),
        (5, 8, ts("2101-04-01 00:00"), ts("2101-04-02 00:00"), None, "E", "I", None, None, None, 0),
        (6, 99, ts("2101-04-01 00:00"), ts("2101-04-02 00:00"), None, "E", "I", None, None, None, 0),
    ], ADMISSIONS)
    patients = spark.createDataFrame([(7, "F", ts("2050-01-01 00:00"), None, 0),
                                      (8, "M", ts("2050-01-01 00:00"), None, 0)], PATIENTS)
    got = dict(rows(adm.readmission_flags(admissions, patients), "hadm_id", "readmit_thirty"))
    # Ranks by admit time, latest first: 4 -> 1, 2 and 3 tie at 2, 1 -> 4.  Admission 4 pairs with
    # both tied admissions (discharge 04-02 minus admit 01-20 = 71 days: 0); the tied ones have no
    # rank-3 partner (0); the first has none (0).
    assert got == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: None}
    gap = {r["hadm_id"]: (r["previous_hadm_id"], r["gap_days"], r["readmit_thirty"])
           for r in adm.readmission_gap(admissions).collect()}
    assert gap[1] == (None, None, 0)
    assert gap[2] == (1, 15, 1)
    assert gap[3] == (2, -5, 1)      # overlapping stays count as a readmission
    assert gap[4] == (3, 22, 1)


def test_split_is_stable_and_proportional(spark):
    stays = spark.range(1, 20001).select(F.col("id").alias("subject_id"), (F.col("id") * 7).alias("hadm_id"),
                                         (F.col("id") * 131 + 200000000).alias("icustay_id"))
    a = coh.cohort_split(stays)
    b = coh.cohort_split(stays.repartition(13).filter(F.col("subject_id") % 3 != 0))
    share = a.filter(F.col("population") == "cohort").count() / 20000
    assert abs(share - 0.6) <= 0.01
    joined = a.join(b, "icustay_id").filter(a["population"] != b["population"])
    assert joined.count() == 0


def test_stratified_split_and_folds(spark):
    base = spark.range(0, 12000).select((F.col("id") * 17 + 5).alias("icustay_id"),
                                        F.when(F.col("id") % 4 == 0, 1).otherwise(0).alias("death_4_days"))
    parts = coh.stratified_split(base)
    per = parts.groupBy("death_4_days").agg(F.avg(F.when(F.col("part") == "test", 1).otherwise(0)).alias("s"))
    for r in per.collect():
        assert abs(r["s"] - 0.25) <= 0.01
    again = coh.stratified_split(base.repartition(7))
    assert parts.join(again, "icustay_id").filter(parts["part"] != again["part"]).count() == 0
    folds = coh.cv_folds(base)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 6 and all(abs(s / 12000 - 1 / 6) <= 0.01 for s in sizes)
    assert folds.count() == 12000
