"""Measurement ingestion, snapshot times and time-windowed wide tables.

Raw lab and chart rows are filtered to the used codes in the scan (the code list
is an ``IN`` predicate pushed into parquet), labelled and capped through literal
map lookups (no join), and de-duplicated on ``row_id``.  De-duplicating on the
row id spreads any hot admission evenly over the shuffle.

Wide tables join clean events to stays on (subject_id, hadm_id) with the time
window as a residual join condition, aggregate every label in one conditional
aggregate (one shuffle, partial aggregation on the map side), and then left-join
the small per-admission result back to the population, so a stay without any
event keeps its all-null row.  Which side to broadcast is left to adaptive query
execution, which measures the population at run time.  Events are dealt to a fixed
number of shares within each admission, which are joined and aggregated apart and
merged at the end, so a single very long stay does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.codes import (
    CELSIUS_CAP, FAHRENHEIT_CAP, LAB_CODES, LAB_LABELS, PLAIN_VITAL_CAP, VITAL_CODES, VITAL_LABELS,
)
from wardlight.functions.rounding import micro_units, rounded_mean
from wardlight.functions.sql import DAY_US, round2_sql, us, values_sql

SNAPSHOT_DAYS = 4
WINDOW_HOURS = 12
STAY_KEYS = ["subject_id", "hadm_id", "icustay_id"]
SHARES = 16  # parts that an admission's events are dealt to


def _literal_map(pairs: dict) -> Column:
    args = []
    for k, v in pairs.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def _used(events: DataFrame, codes: dict) -> DataFrame:
    """Rows with a listed code and a positive value.  The first two conditions reach the parquet scan."""
    value = F.col("valuenum")
    return events.filter(F.col("itemid").isin(list(codes)) & (value > 0) & ~F.isnan(value))


def _lab_values(kept: DataFrame, codes: dict[int, tuple[str, float]]) -> DataFrame:
    """Used lab rows with their label, and their value capped to null."""
    labels = _literal_map({k: v[0] for k, v in codes.items()})
    caps = _literal_map({k: float(v[1]) for k, v in codes.items()})
    item, v = F.col("itemid"), F.col("valuenum")
    return kept.withColumns({"label": labels[item], "value": F.when(v > caps[item], F.lit(None).cast("double")).otherwise(v)}).drop("valuenum")


LAB_COLUMNS = ["row_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum"]


def lab_events_clean(labevents: DataFrame, codes: dict[int, tuple[str, float]] = LAB_CODES) -> DataFrame:
    """Clean lab rows: listed codes, valid positive values, label, value capped to null, one row per row_id."""
    # Copies go while all columns are still numbers, so Spark can remove them by hashing instead of sorting.
    return _lab_values(_used(labevents, codes).select(LAB_COLUMNS).dropDuplicates(["row_id"]), codes)


def lab_events_dealt(labevents: DataFrame, codes: dict[int, tuple[str, float]] = LAB_CODES) -> DataFrame:
    """:func:`lab_events_clean` for wide tables: rows of known admissions with the ``share`` that each is dealt to.

    Copies of a row fall to one share, so they are removed where the share meets its stays, and rows move only once.
    """
    kept = _used(labevents, codes).select(LAB_COLUMNS).filter(F.col("hadm_id").isNotNull())
    place = ["subject_id", "hadm_id", "share"]
    return _lab_values(_shared_out(kept, "row_id").repartition(*place).dropDuplicates([*place, "row_id"]), codes)


def lab_code_counts(labevents: DataFrame, codes: dict[int, tuple[str, float]] = LAB_CODES) -> DataFrame:
    """Rows per code as delivered, removed for each reason, and kept by :func:`lab_events_clean`.

    Copies of a row count as repeated; an unlisted code comes before an invalid value.  Listed codes without rows show
    zeros.
    """
    item, value = F.col("itemid"), F.col("valuenum")
    # The copies of a row meet here; afterwards there is one row for each row_id.
    once = labevents.groupBy("row_id", "itemid").agg(F.count(F.lit(1)).alias("copies"), F.max("valuenum").alias("valuenum"))
    listed, valid = item.isin(list(codes)), F.coalesce((value > 0) & ~F.isnan(value), F.lit(False))
    caps = _literal_map({k: float(v[1]) for k, v in codes.items()})
    counts = once.groupBy("itemid").agg(
        F.sum("copies").alias("rows_before"), F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(~listed).alias("unlisted"), F.count_if(listed & ~valid).alias("invalid"),
        F.count_if(listed & valid).alias("rows_after"), F.count_if(listed & valid & (value > caps[item])).alias("implausible"))
    known = labevents.sparkSession.createDataFrame([(k, v[0]) for k, v in codes.items()], "itemid int, label string")
    numbers = ["rows_before", "repeated", "unlisted", "invalid", "rows_after", "implausible"]
    return known.join(counts, "itemid", "full").select(
        "itemid", "label", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers))


def _quarantine(events: DataFrame, codes: list[int], keys: list[str]) -> DataFrame:
    item, value = F.col("itemid"), F.col("valuenum")
    reason = (F.when(~item.isin(codes), "unlisted_code")
              .when(value.isNull() | F.isnan(value), "null_value")
              .when(value <= 0, "non_positive_value"))
    return (events.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*keys, "itemid", "charttime", "value", "valuenum", "reason"))


def lab_events_quarantine(labevents: DataFrame, codes: dict[int, tuple[str, float]] = LAB_CODES) -> DataFrame:
    """Lab rows left out of the clean table as delivered, copies included, with the reason."""
    return _quarantine(labevents, list(codes), ["row_id", "subject_id", "hadm_id"])


def vital_values(chartevents: DataFrame, codes: dict[int, tuple[str, str]] = VITAL_CODES) -> DataFrame:
    """Listed vital rows with valid values, labelled, capped and in Celsius (copies not yet removed)."""
    labels = _literal_map({k: v[0] for k, v in codes.items()})
    kinds = _literal_map({k: v[1] for k, v in codes.items()})
    item, v = F.col("itemid"), F.col("valuenum")
    kind = kinds[item]
    value = (F.when(kind == "fahrenheit", F.when(v >= FAHRENHEIT_CAP, F.lit(None)).otherwise((v - 32) / 1.8))
             .when(kind == "celsius", F.when(v >= CELSIUS_CAP, F.lit(None)).otherwise(v))
             .otherwise(F.when(v > PLAIN_VITAL_CAP, F.lit(None)).otherwise(v)))
    return _used(chartevents, codes).select(
        "row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime",
        labels[item].alias("label"), value.cast("double").alias("value"),
    )


def vital_events_clean(chartevents: DataFrame, codes: dict[int, tuple[str, str]] = VITAL_CODES) -> DataFrame:
    """Clean vital rows: listed codes, valid values, capped, Fahrenheit converted to Celsius, one per row_id."""
    columns = ["row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime", "valuenum"]
    return vital_values(_used(chartevents, codes).select(columns).dropDuplicates(["row_id"]), codes)


def vital_events_quarantine(chartevents: DataFrame, codes: dict[int, tuple[str, str]] = VITAL_CODES) -> DataFrame:
    """Chart rows left out of the clean table as delivered, copies included, with the reason."""
    return _quarantine(chartevents, list(codes), ["row_id", "subject_id", "hadm_id", "icustay_id"])


def snapshot_dates(icustays: DataFrame, patients: DataFrame, days: int = SNAPSHOT_DAYS) -> DataFrame:
    """Each stay's snapshot time ``labdate``: four days before death or discharge where possible.

    First matching rule wins; a comparison with a null fails:
    (1) death known, at least d after admission to the unit and at most d after
    leaving it: dod - d; (2) death known, stay at least d long and death more than
    d after leaving: outtime - d; (3) death known less than d after admission:
    intime; (4) no death and stay at least d long: outtime - d; (5) intime.
    """
    d = F.expr(f"INTERVAL {days} DAYS")
    j = icustays.select("subject_id", "hadm_id", "icustay_id", "intime", "outtime").join(
        patients.select("subject_id", "dod"), "subject_id")
    dod, tin, tout = F.col("dod"), F.col("intime"), F.col("outtime")
    labdate = (F.when(dod.isNotNull() & (dod - tin >= d) & (dod - tout <= d), dod - d)
               .when(dod.isNotNull() & (tout - tin >= d) & (dod - tout > d), tout - d)
               .when(dod.isNotNull() & (dod - tin < d), tin)
               .when(dod.isNull() & (tout - tin >= d), tout - d)
               .otherwise(tin))
    return j.select("subject_id", "hadm_id", "icustay_id", labdate.alias("labdate"))


def _wide(matched: DataFrame, keys: list[str], labels: list[str], how: str) -> DataFrame:
    """One conditional aggregate per label (a single shuffle), rounded to two decimals.

    Means are summed exactly in millionths (:mod:`wardlight.functions.rounding`), so
    a mean lying on a half rounds the same way whatever the partitioning.
    """
    def of(lab: str, v: Column) -> Column:
        return F.when(F.col("label") == lab, v)

    # First for each share of an admission's events, then for the admission: sums in whole units and maxima merge exactly.
    if how == "max":
        parts = matched.groupBy(*keys, "share").agg(*[F.max(of(lab, F.col("value"))).alias(lab) for lab in labels])
        return parts.groupBy(*keys).agg(*[F.round(F.max(lab), 2).cast("double").alias(lab) for lab in labels])
    micro = micro_units(F.col("value"))
    parts = matched.groupBy(*keys, "share").agg(
        *[F.sum(of(lab, micro)).alias(f"_s_{lab}") for lab in labels],
        *[F.count(of(lab, micro)).alias(f"_n_{lab}") for lab in labels])
    sums = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for lab in labels for c in (f"_s_{lab}", f"_n_{lab}")])
    return sums.select(*keys, *[rounded_mean(f"_s_{lab}", f"_n_{lab}").alias(lab) for lab in labels])


def _shared_out(events: DataFrame, *by: str) -> DataFrame:
    """Deal events to shares, so that one very long stay spreads over several tasks in joins and aggregates."""
    if "share" in events.columns:
        return events
    return events.withColumn("share", F.pmod(F.xxhash64(*(by or events.columns)), F.lit(SHARES)).cast("int"))


def _event_columns(events: DataFrame, keys: list[str]) -> DataFrame:
    """What wide tables read of events, with the share if they have been dealt."""
    wanted = [*keys, "charttime", "label", "value", "share"]
    return events.select([c for c in wanted if c in events.columns])


def _window_match(events: DataFrame, stays: DataFrame, lo: Column, hi: Column,
                  keys: list[str]) -> DataFrame:
    e = _shared_out(events).alias("e")
    # Stays are far fewer than events: looked up by hash in each task, they spare sorting the events.
    s = stays.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))).hint("shuffle_hash").alias("s")
    cond = [F.col(f"e.{k}") == F.col(f"s.{k}") for k in [*keys, "share"]]
    cond += [F.col("e.charttime") >= lo, F.col("e.charttime") <= hi]
    out = e.join(s, cond, "inner")
    return out.select(*[F.col(f"s.{k}").alias(k) for k in keys], *[F.col(f"s.{c}").alias(c)
                      for c in stays.columns if c not in keys],
                      F.col("e.charttime").alias("charttime"), F.col("e.label").alias("label"),
                      F.col("e.value").alias("value"), F.col("e.share").alias("share"))


def snapshot_wide(clean: DataFrame, snapshot: DataFrame, labels: list[str], how: str,
                  hours: int = WINDOW_HOURS) -> DataFrame:
    """One row per (subject_id, hadm_id) of ``snapshot`` with each label aggregated in the window.

    ``snapshot`` holds the population's stays with their ``labdate``; events of the
    same admission within ``labdate`` +/- ``hours`` (inclusive) are aggregated
    (``how`` = 'mean' or 'max'), rounded to 2 decimals.  An event matched by two
    stays of one admission counts twice.
    """
    w = F.expr(f"INTERVAL {hours} HOURS")
    stays = snapshot.select("subject_id", "hadm_id", "labdate")
    matched = _window_match(_event_columns(clean, ["subject_id", "hadm_id"]), stays,
                            F.col("s.labdate") - w, F.col("s.labdate") + w, ["subject_id", "hadm_id"])
    wide = _wide(matched, ["subject_id", "hadm_id"], labels, how)
    admissions = snapshot.select("subject_id", "hadm_id").distinct()
    return admissions.join(wide, ["subject_id", "hadm_id"], "left").select("subject_id", "hadm_id", *labels)


def lab_snapshot_wide(clean_labs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Mean of each of the twelve labs within 12 hours of the snapshot, one row per admission."""
    return snapshot_wide(clean_labs, snapshot, LAB_LABELS, "mean")


def vital_snapshot_wide(vitals: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Maximum of each of the four vitals within 12 hours of the snapshot, one row per admission.

    ``vitals`` may hold copies of rows, as they do not change a maximum.
    """
    return snapshot_wide(vitals, snapshot, VITAL_LABELS, "max")


def lab_admission_wide(clean_labs: DataFrame, stays: DataFrame) -> DataFrame:
    """Mean of each lab over the whole admission, each row once per admission, one row per admission."""
    admissions = stays.select("subject_id", "hadm_id").distinct()
    shares = admissions.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    events = _shared_out(_event_columns(clean_labs, ["subject_id", "hadm_id"])).join(
        shares, ["subject_id", "hadm_id", "share"], "left_semi")
    wide = _wide(events, ["subject_id", "hadm_id"], LAB_LABELS, "mean")
    return admissions.join(wide, ["subject_id", "hadm_id"], "left").select("subject_id", "hadm_id", *LAB_LABELS)


def _measured_days(clean: DataFrame, stays: DataFrame, labels: list[str], how: str, keys: list[str]) -> DataFrame:
    """One row per stay and chart date with a match inside [intime, outtime].

    ``stays`` holds (subject_id, hadm_id, icustay_id, intime, outtime); events are
    matched on ``keys`` and the stay interval (inclusive); a null outtime matches
    nothing.
    """
    s = stays.select(*STAY_KEYS, "intime", "outtime")
    matched = _window_match(_event_columns(clean, keys), s, F.col("s.intime"), F.col("s.outtime"), keys)
    return _wide(matched.withColumn("chartdate", F.to_date("charttime")), [*STAY_KEYS, "chartdate"], labels, how)


def lab_days(clean_labs: DataFrame, stays: DataFrame) -> DataFrame:
    """Daily mean of each lab per stay for results taken during the stay; only days with results."""
    return _measured_days(clean_labs, stays, LAB_LABELS, "mean", ["subject_id", "hadm_id"])


def vital_days(vitals: DataFrame, stays: DataFrame) -> DataFrame:
    """Daily maximum of each vital per stay for charts of that stay taken during it; only days with charts.

    ``vitals`` may hold copies of rows, as they do not change a maximum.
    """
    return _measured_days(vitals, stays, VITAL_LABELS, "max", STAY_KEYS)


def _with_empty_stays(days: DataFrame, stays: DataFrame) -> DataFrame:
    """Measured days, and one all-null row for each stay without any."""
    return stays.select(*STAY_KEYS).join(days, STAY_KEYS, "left").select(days.columns)


def lab_daily_wide(clean_labs: DataFrame, stays: DataFrame) -> DataFrame:
    """:func:`lab_days`, and an all-null row for each stay without results."""
    return _with_empty_stays(lab_days(clean_labs, stays), stays)


def vital_daily_wide(vitals: DataFrame, stays: DataFrame) -> DataFrame:
    """:func:`vital_days`, and an all-null row for each stay without charts."""
    return _with_empty_stays(vital_days(vitals, stays), stays)


def lab_value_profile(clean_labs: DataFrame, clean_vitals: DataFrame,
                      labels: list[str] = LAB_LABELS + VITAL_LABELS) -> DataFrame:
    """Count, mean, sample stddev, extremes and approximate quartiles of clean values per label.

    One grouped aggregate over both tables; labels without a value give n = 0.
    """
    values = clean_labs.select("label", "value").unionByName(clean_vitals.select("label", "value"))
    stats = values.groupBy("label").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("q"),
        F.max("value").alias("max"))
    spark = clean_labs.sparkSession
    all_labels = spark.createDataFrame([(lab,) for lab in labels], "label string")
    return all_labels.join(stats, "label", "left").select(
        "label", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "stddev", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


# Reference SQL (DuckDB) stating what the measurement operators return over the raw tables.
def _lab_codes_sql() -> str:
    return values_sql([(k, v[0], float(v[1])) for k, v in LAB_CODES.items()], ["c_itemid", "label", "cap"], "c")


def _vital_codes_sql() -> str:
    return values_sql([(k, v[0], v[1]) for k, v in VITAL_CODES.items()], ["c_itemid", "label", "unit_kind"], "c")


LAB_EVENTS_CLEAN_SQL = f"""
SELECT l.row_id, l.subject_id, l.hadm_id, l.itemid, l.charttime, c.label,
  CASE WHEN l.valuenum > c.cap THEN NULL ELSE l.valuenum END AS value
FROM (SELECT DISTINCT ON (row_id) * FROM labevents) l JOIN {_lab_codes_sql()} ON c_itemid = l.itemid
WHERE l.valuenum IS NOT NULL AND l.valuenum > 0
"""

VITAL_EVENTS_CLEAN_SQL = f"""
SELECT v.row_id, v.subject_id, v.hadm_id, v.icustay_id, v.itemid, v.charttime, c.label,
  CAST(CASE WHEN c.unit_kind = 'fahrenheit' THEN
              CASE WHEN v.valuenum >= {FAHRENHEIT_CAP} THEN NULL ELSE (v.valuenum - 32) / 1.8 END
            WHEN c.unit_kind = 'celsius' THEN
              CASE WHEN v.valuenum >= {CELSIUS_CAP} THEN NULL ELSE v.valuenum END
            ELSE CASE WHEN v.valuenum > {PLAIN_VITAL_CAP} THEN NULL ELSE v.valuenum END END AS DOUBLE) AS value
FROM (SELECT DISTINCT ON (row_id) * FROM chartevents) v JOIN {_vital_codes_sql()} ON c_itemid = v.itemid
WHERE v.valuenum IS NOT NULL AND v.valuenum > 0
"""

_D = f"{SNAPSHOT_DAYS} * {DAY_US}"
SNAPSHOT_DATES_SQL = f"""
SELECT i.subject_id, i.hadm_id, i.icustay_id,
  CASE WHEN p.dod IS NOT NULL AND {us('p.dod')} - {us('i.intime')} >= {_D}
            AND {us('p.dod')} - {us('i.outtime')} <= {_D} THEN p.dod - INTERVAL {SNAPSHOT_DAYS} DAY
       WHEN p.dod IS NOT NULL AND {us('i.outtime')} - {us('i.intime')} >= {_D}
            AND {us('p.dod')} - {us('i.outtime')} > {_D} THEN i.outtime - INTERVAL {SNAPSHOT_DAYS} DAY
       WHEN p.dod IS NOT NULL AND {us('p.dod')} - {us('i.intime')} < {_D} THEN i.intime
       WHEN p.dod IS NULL AND {us('i.outtime')} - {us('i.intime')} >= {_D} THEN i.outtime - INTERVAL {SNAPSHOT_DAYS} DAY
       ELSE i.intime END AS labdate
FROM icustays i JOIN patients p ON p.subject_id = i.subject_id
"""


def _wide_sql(agg: str, labels: list[str]) -> str:
    def one(lab: str) -> str:
        v = f"CASE WHEN m.label = '{lab}' THEN m.value END"
        x = f"sum(CAST({v} AS DECIMAL(18, 6))) / count({v})" if agg == "avg" else f"{agg}({v})"
        return f"{round2_sql(x)} AS {lab}"
    return ",\n  ".join(one(lab) for lab in labels)


def snapshot_wide_sql(clean_sql: str, stays_sql: str, labels: list[str], agg: str,
                      hours: int = WINDOW_HOURS) -> str:
    """Window aggregate around each stay's snapshot time, one row per admission of ``stays_sql``."""
    return f"""
WITH snap AS (
  SELECT d.* FROM ({SNAPSHOT_DATES_SQL}) d WHERE d.icustay_id IN (SELECT icustay_id FROM ({stays_sql}) s)
), m AS (
  SELECT s.subject_id, s.hadm_id, c.label, c.value
  FROM snap s JOIN ({clean_sql}) c ON c.subject_id = s.subject_id AND c.hadm_id = s.hadm_id
   AND c.charttime >= s.labdate - INTERVAL {hours} HOUR AND c.charttime <= s.labdate + INTERVAL {hours} HOUR
)
SELECT a.subject_id, a.hadm_id,
  {_wide_sql(agg, labels)}
FROM (SELECT DISTINCT subject_id, hadm_id FROM snap) a
LEFT JOIN m ON m.subject_id = a.subject_id AND m.hadm_id = a.hadm_id
GROUP BY a.subject_id, a.hadm_id
"""


def lab_admission_wide_sql(stays_sql: str) -> str:
    return f"""
WITH a AS (SELECT DISTINCT subject_id, hadm_id FROM ({stays_sql}) s)
SELECT a.subject_id, a.hadm_id,
  {_wide_sql('avg', LAB_LABELS)}
FROM a LEFT JOIN ({LAB_EVENTS_CLEAN_SQL}) m ON m.subject_id = a.subject_id AND m.hadm_id = a.hadm_id
GROUP BY a.subject_id, a.hadm_id
"""


def daily_wide_sql(clean_sql: str, stays_sql: str, labels: list[str], agg: str, match_stay: bool,
                   keep_empty: bool = True) -> str:
    """Per stay and chart date aggregate of events inside [intime, outtime]."""
    stay_cond = " AND c.icustay_id = s.icustay_id" if match_stay else ""
    empty = f"""
UNION ALL
SELECT s.subject_id, s.hadm_id, s.icustay_id, CAST(NULL AS DATE) AS chartdate,
  {", ".join(f"CAST(NULL AS DOUBLE) AS {lab}" for lab in labels)}
FROM st s WHERE s.icustay_id NOT IN (SELECT icustay_id FROM m)""" if keep_empty else ""
    return f"""
WITH st AS (
  SELECT s.subject_id, s.hadm_id, s.icustay_id, i.intime, i.outtime
  FROM ({stays_sql}) s JOIN icustays i ON i.icustay_id = s.icustay_id
), m AS (
  SELECT s.subject_id, s.hadm_id, s.icustay_id, CAST(c.charttime AS DATE) AS chartdate, c.label, c.value
  FROM st s JOIN ({clean_sql}) c ON c.subject_id = s.subject_id AND c.hadm_id = s.hadm_id{stay_cond}
   AND c.charttime >= s.intime AND c.charttime <= s.outtime
)
SELECT m.subject_id, m.hadm_id, m.icustay_id, m.chartdate,
  {_wide_sql(agg, labels)}
FROM m GROUP BY m.subject_id, m.hadm_id, m.icustay_id, m.chartdate{empty}
"""


ALL_STAYS_SQL = "SELECT subject_id, hadm_id, icustay_id FROM icustays"
VITALS_DAILY_ALL_STAYS_SQL = daily_wide_sql(VITAL_EVENTS_CLEAN_SQL, ALL_STAYS_SQL, VITAL_LABELS, "max", True,
                                            keep_empty=False)
