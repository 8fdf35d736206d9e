"""Measurement cleaning, time-window wide tables, note documents and tokens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows, ts
from wardlight.functions.text import tokens
from wardlight.operators import events as evt
from wardlight.operators import notes as nts
from wardlight.sources.schemas import CHARTEVENTS, LABEVENTS, NOTEEVENTS


def _lab(row_id, itemid, valuenum, charttime="2101-01-05 12:00", subject=1, hadm=10):
    return (row_id, subject, hadm, itemid, ts(charttime), None, valuenum, None, None)


def test_lab_cleaning_caps_labels_and_copies(spark):
    raw = spark.createDataFrame([
        _lab(1, 50862, 10.0),        # albumin exactly at the cap stays
        _lab(2, 50862, 10.01),       # above the cap: value null, row kept
        _lab(3, 50809, 0.0),         # non-positive: dropped
        _lab(4, 50809, None),        # null value: dropped
        _lab(5, 99999, 5.0),         # unlisted code: dropped
        _lab(6, 51301, 7.5),
        _lab(6, 51301, 7.5),         # delivered twice: counts once
        _lab(7, 50931, float("nan")),  # NaN is treated as missing
    ], LABEVENTS)
    from wardlight.sources.tables import _nan_to_null
    clean = evt.lab_events_clean(_nan_to_null(raw))
    assert rows(clean, "row_id", "label", "value") == [(1, "albumin", 10.0), (2, "albumin", None), (6, "wbc", 7.5)]
    reasons = dict(rows(evt.lab_events_quarantine(_nan_to_null(raw)), "row_id", "reason"))
    assert reasons == {3: "non_positive_value", 4: "null_value", 5: "unlisted_code", 7: "null_value"}


def test_vital_cleaning_units_and_caps(spark):
    def chart(row_id, itemid, v):
        return (row_id, 1, 10, 100, itemid, ts("2101-01-05 12:00"), None, None, v, None, None)
    raw = spark.createDataFrame([chart(1, 223761, 98.6), chart(2, 678, 120.0), chart(3, 223762, 49.9),
                                 chart(4, 676, 50.0), chart(5, 220045, 500.0), chart(6, 211, 500.5),
                                 chart(7, 220179, -3.0)], CHARTEVENTS)
    got = dict(rows(evt.vital_events_clean(raw), "row_id", "value"))
    assert abs(got[1] - 37.0) < 1e-9
    assert got[2] is None and got[3] == 49.9 and got[4] is None and got[5] == 500.0 and got[6] is None
    assert 7 not in got


def test_copies_of_lab_rows_go_where_the_rows_meet_their_stays(spark):
    labs = spark.createDataFrame([_lab(1, 50912, 1.0), _lab(1, 50912, 1.0), _lab(2, 50912, 4.0), _lab(3, 50912, 9.0, hadm=None),
                                  _lab(4, 50862, 10.01), _lab(5, 50912, 7.0, "2101-01-07 09:00")], LABEVENTS)
    stays = spark.createDataFrame([(1, 10, 100, ts("2101-01-05 00:00"), ts("2101-01-06 00:00")), (1, 10, 101, ts("2101-01-07 00:00"), None)],
                                  "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, outtime timestamp_ntz")
    dealt, clean = (evt.lab_days(labs_of(labs), stays) for labs_of in (evt.lab_events_dealt, evt.lab_events_clean))

    def moves(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert moves(dealt) == moves(clean) - 1
    assert rows(dealt) == rows(clean)
    assert rows(dealt, "icustay_id", "chartdate", "creatinine", "albumin") == [(100, dt.date(2101, 1, 5), 2.5, None)]


def test_measured_days_leave_out_stays_without_events(spark):
    charts = spark.createDataFrame([(1, 1, 10, 100, 220045, ts("2101-01-05 12:00"), None, None, 80.0, None, None)], CHARTEVENTS)
    stays = spark.createDataFrame([(1, 10, i, ts("2101-01-05 00:00"), ts("2101-01-06 00:00")) for i in (100, 101)],
                                  "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, outtime timestamp_ntz")
    vitals = evt.vital_values(charts)
    assert rows(evt.vital_days(vitals, stays), "icustay_id", "chartdate") == [(100, dt.date(2101, 1, 5))]
    assert rows(evt.vital_daily_wide(vitals, stays), "icustay_id", "chartdate") == [(100, dt.date(2101, 1, 5)), (101, None)]


def test_snapshot_window_edges_and_keep_all(spark):
    labs = spark.createDataFrame([
        _lab(1, 50912, 1.01, "2101-01-05 00:00"),   # exactly labdate - 12 h: inside
        _lab(2, 50912, 1.02, "2101-01-06 00:00"),   # exactly labdate + 12 h: inside
        _lab(3, 50912, 9.00, "2101-01-06 00:00:01"),  # one second late: outside
        _lab(4, 51006, 20.0, "2101-01-05 12:00", hadm=None),  # outpatient result matches nothing
    ], LABEVENTS)
    snapshot = spark.createDataFrame([(1, 10, 100, ts("2101-01-05 12:00")), (2, 20, 200, ts("2101-01-05 12:00"))],
                                     "subject_id long, hadm_id long, icustay_id long, labdate timestamp_ntz")
    wide = evt.lab_snapshot_wide(evt.lab_events_clean(labs), snapshot)
    got = {r["hadm_id"]: r for r in wide.collect()}
    assert got[10]["creatinine"] == 1.02        # mean 1.015 rounds half away from zero
    assert got[10]["bun"] is None
    assert all(got[20][c] is None for c in evt.LAB_LABELS)   # stay without events keeps an all-null row


def test_exact_mean_halves_round_away_from_zero(spark):
    vals = [12.93, 12.94] + [0.1] * 3 + [0.2] * 3
    labs = spark.createDataFrame([_lab(i, 50868 if i < 2 else 51006, v, hadm=10) for i, v in enumerate(vals)],
                                 LABEVENTS)
    stays = spark.createDataFrame([(1, 10)], "subject_id long, hadm_id long")
    wide = evt.lab_admission_wide(evt.lab_events_clean(labs).repartition(5), stays).first()
    assert wide["aniongap"] == 12.94
    assert wide["bun"] == 0.15


def test_daily_wide_matches_inside_the_stay(spark):
    labs = spark.createDataFrame([_lab(1, 50912, 1.0, "2101-01-01 09:00"), _lab(2, 50912, 3.0, "2101-01-01 23:00"),
                                  _lab(3, 50912, 5.0, "2101-01-02 10:00"), _lab(4, 50912, 7.0, "2101-01-03 09:01")],
                                 LABEVENTS)
    stays = spark.createDataFrame([(1, 10, 100, ts("2101-01-01 09:00"), ts("2101-01-03 09:00")),
                                   (1, 10, 101, ts("2101-01-01 09:00"), None)],
                                  "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, "
                                  "outtime timestamp_ntz")
    got = rows(evt.lab_daily_wide(evt.lab_events_clean(labs), stays), "icustay_id", "chartdate", "creatinine")
    assert got == [(100, dt.date(2101, 1, 1), 2.0), (100, dt.date(2101, 1, 2), 5.0), (101, None, None)]


def _note(row_id, category, text, chartdate="2101-01-05", charttime=None, iserror=None, hadm=10):
    return (row_id, 1, hadm, dt.date.fromisoformat(chartdate), ts(charttime) if charttime else None, None,
            category, None, iserror, text)


def test_note_documents_order_categories_and_nulls(spark):
    # Made-up report snippets for the test.
    notes = spark.createDataFrame([
        _note(1, "ECHO", "b", charttime="2101-01-05 10:00"),
        _note(2, "ECG", "a"),                         # no chart time sorts first within the day
        _note(3, "Echo", "wrong case"),
        _note(4, " ECG", "leading space"),
        _note(5, "ECG", None),                        # null text is skipped
        _note(6, "ECG", "retracted", iserror="1"),
        _note(7, "ECHO", "c", chartdate="2101-01-04"),
        _note(7, "ECHO", "c", chartdate="2101-01-04"),  # delivered twice
    ], NOTEEVENTS)
    q = nts.echo_ecg_notes(notes)
    snapshot = spark.createDataFrame([(1, 10, 100, ts("2101-01-04 12:00")), (1, 10, 101, ts("2101-01-04 12:00")),
                                      (2, 20, 200, ts("2101-01-04 12:00"))],
                                     "subject_id long, hadm_id long, icustay_id long, labdate timestamp_ntz")
    got = dict(rows(nts.notes_snapshot(q, snapshot), "hadm_id", "echo_ecg"))
    # Both stays of admission 10 match every note, so each text appears twice.
    assert got == {10: "ccaabb", 20: None}
    stays = spark.createDataFrame([(1, 10, 100, ts("2101-01-04 00:00"), ts("2101-01-05 12:00"))],
                                  "subject_id long, hadm_id long, icustay_id long, intime timestamp_ntz, "
                                  "outtime timestamp_ntz")
    daily = rows(nts.notes_daily(q, stays), "chartdate", "echo_ecg")
    assert daily == [(dt.date(2101, 1, 4), "c"), (dt.date(2101, 1, 5), "ab")]


def test_tokens_unicode_digits_and_stop_words(spark):
    df = spark.createDataFrame([("The LV_ef was 55%; Wörld-class dilatation [**Name**] abc dilated",), (None,),
                                ("supercalifragilisticexpialidocious ok",)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got[0] == ["wörld", "class", "dilatation", "dilated"]   # "name" is a stop word
    assert got[1] == []
    assert got[2] == []          # longer than 15 characters and shorter than 4 are dropped
    custom = df.select(tokens("t", stop_words=["class"])).first()[0]
    assert "class" not in custom and "was" not in custom


def test_bag_of_words_and_vocabulary(spark):
    docs = spark.createDataFrame([(1, 10, ["heart", "valve", "heart"]), (2, 20, ["heart"]), (3, 30, [])],
                                 "subject_id long, hadm_id long, tokens array<string>")
    bow = nts.bag_of_words(docs)
    assert rows(bow, "hadm_id", "token", "count") == [(10, "heart", 2), (10, "valve", 1), (20, "heart", 1)]
    assert rows(nts.vocabulary(bow)) == [("heart", 2, 3), ("valve", 1, 1)]
