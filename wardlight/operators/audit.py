"""Checks of a freshly loaded extract: broken links, repeated rows, impossible times and shifted birth dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.sources.tables import ClinicalTables

SHIFTED_YEARS = 200  # an age at admission from which the birth date was moved to hide a great age


def _counts(table: DataFrame, name: str, checks: dict[str, Column]) -> DataFrame:
    """(table_name, check_name, rows_total, rows_found), all checks in one aggregate."""
    row = table.agg(F.count("*").alias("rows_total"), *[F.count_if(check).alias(check_name) for check_name, check in checks.items()])
    found = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("rows_found")) for c in checks])
    return row.select(F.lit(name).alias("table_name"), "rows_total", F.inline(found)).select(
        "table_name", "check_name", "rows_total", "rows_found")


def _repeated(events: DataFrame, name: str) -> DataFrame:
    """Rows beyond the first with their row_id; rows of one id are counted before they meet."""
    copies = events.groupBy("row_id").agg(F.count("*").alias("n"))
    return copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_total"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows_found")).select(
        F.lit(name).alias("table_name"), F.lit("repeated").alias("check_name"), "rows_total", "rows_found")


def extract_audit(tables: ClinicalTables) -> DataFrame:
    """One row per table and check, also where nothing is found.

    ``repeated`` counts rows beyond the first with a row_id; all other checks count copies each.  A comparison with a null
    finds nothing, and a row can count in several checks.
    """
    persons = tables.patients.select("subject_id", "dob", F.lit(True).alias("person"))
    admissions = tables.admissions.select("hadm_id", F.col("subject_id").alias("owner"), "admittime", "dischtime",
                                          F.lit(True).alias("admission"))

    def linked(table: DataFrame, columns: list[str]) -> DataFrame:
        # Both sides are one row a key, so no row is multiplied, and adaptive execution splits a key with many rows.
        return table.select("subject_id", "hadm_id", *columns).join(persons, "subject_id", "left").join(admissions, "hadm_id", "left")

    no_person, has_admission = F.col("person").isNull(), F.col("hadm_id").isNotNull()
    unlinked, no_admission = F.col("hadm_id").isNull(), has_admission & F.col("admission").isNull()
    other_person = F.col("owner") != F.col("subject_id")
    outside = (F.col("charttime") < F.col("admittime")) | (F.col("charttime") > F.col("dischtime"))
    shifted = F.col("admittime") >= F.col("dob") + F.expr(f"INTERVAL {SHIFTED_YEARS} YEARS")
    stays = linked(tables.icustays, ["intime", "outtime"])
    parts = [
        _counts(tables.admissions.join(persons, "subject_id", "left"), "admissions", {
            "no_person": no_person, "reversed": F.col("dischtime") < F.col("admittime"), "shifted_birth": shifted}),
        _counts(stays, "icustays", {
            "no_person": no_person, "no_admission": no_admission, "other_person": other_person,
            "reversed": F.col("outtime") < F.col("intime")}),
        _counts(linked(tables.labevents, ["charttime"]), "labevents", {
            "no_person": no_person, "unlinked": unlinked, "no_admission": no_admission, "other_person": other_person,
            "outside": outside}),
        _counts(linked(tables.chartevents, ["charttime"]), "chartevents", {
            "no_person": no_person, "no_admission": no_admission, "other_person": other_person, "outside": outside}),
        _counts(linked(tables.noteevents, []), "noteevents", {
            "no_person": no_person, "unlinked": unlinked, "no_admission": no_admission, "other_person": other_person}),
        *(_repeated(getattr(tables, name), name) for name in ("labevents", "chartevents", "noteevents")),
    ]
    audit = parts[0]
    for part in parts[1:]:
        audit = audit.union(part)
    return audit


def _linked_sql(table: str, checks: dict[str, str]) -> str:
    columns = ", ".join(f"count(*) FILTER (WHERE {condition}) AS {name}" for name, condition in checks.items())
    rows = " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{name}' AS check_name, rows_total, {name} AS rows_found FROM c"
                              for name in checks)
    return f"""
SELECT * FROM (WITH c AS (
  SELECT count(*) AS rows_total, {columns}
  FROM {table} t LEFT JOIN patients p ON p.subject_id = t.subject_id LEFT JOIN admissions a ON a.hadm_id = t.hadm_id
) {rows})"""


_NO_PERSON, _UNLINKED = "p.subject_id IS NULL", "t.hadm_id IS NULL"
_OTHER_PERSON = "a.subject_id <> t.subject_id"
_NO_ADMISSION = "t.hadm_id IS NOT NULL AND a.hadm_id IS NULL"
_OUTSIDE = "t.charttime < a.admittime OR t.charttime > a.dischtime"
EXTRACT_AUDIT_SQL = " UNION ALL ".join([
    _linked_sql("admissions", {"no_person": _NO_PERSON, "reversed": "t.dischtime < t.admittime",
                               "shifted_birth": f"t.admittime >= p.dob + INTERVAL {SHIFTED_YEARS} YEAR"}),
    _linked_sql("icustays", {"no_person": _NO_PERSON, "no_admission": _NO_ADMISSION, "other_person": _OTHER_PERSON,
                             "reversed": "t.outtime < t.intime"}),
    _linked_sql("labevents", {"no_person": _NO_PERSON, "unlinked": _UNLINKED, "no_admission": _NO_ADMISSION, "other_person": _OTHER_PERSON,
                              "outside": _OUTSIDE}),
    _linked_sql("chartevents", {"no_person": _NO_PERSON, "no_admission": _NO_ADMISSION, "other_person": _OTHER_PERSON,
                              "outside": _OUTSIDE}),
    _linked_sql("noteevents", {"no_person": _NO_PERSON, "unlinked": _UNLINKED, "no_admission": _NO_ADMISSION, "other_person": _OTHER_PERSON}),
    *(f"SELECT '{name}', 'repeated', count(*), count(*) - count(DISTINCT row_id) FROM {name}"
      for name in ("labevents", "chartevents", "noteevents")),
])
