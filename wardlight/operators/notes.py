"""Echo and ECG report documents, tokens, vocabulary and bags of words.

Notes qualify when the category is exactly 'ECHO' or 'ECG' and the note was not
retracted.  A note matches a stay of the same admission when its chart date, read
as midnight, falls in the stay's window.  Matched texts are joined per key with
no separator in (chartdate, charttime with nulls first, row_id) order: the order
is carried inside the aggregate as a sort key, never taken from row order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.codes import ECHO_ECG_CATEGORIES
from wardlight.functions.sql import string_list_sql
from wardlight.functions.stemming import stem
from wardlight.functions.text import (
    MAX_TOKEN_CHARS, MIN_KEPT_CHARS, MIN_TOKEN_CHARS, STOP_WORDS, tokens,
)

WINDOW_HOURS = 12
_NO_TIME = "1900-01-01 00:00:00"


def echo_ecg_notes(noteevents: DataFrame, categories: list[str] = ECHO_ECG_CATEGORIES) -> DataFrame:
    """Qualifying notes, one row per row_id, with ``chartstart`` = chartdate at midnight."""
    return (noteevents.filter(F.col("category").isin(categories) & F.col("iserror").isNull())
            .select("row_id", "subject_id", "hadm_id", "chartdate", "charttime", "text")
            .dropDuplicates(["row_id"])
            .withColumn("chartstart", F.to_timestamp_ntz(F.col("chartdate"))))


def joined_text(text: str = "text") -> Column:
    """Aggregate: non-null texts joined with no separator in chart order; null when there are none."""
    key = F.struct(
        F.col("chartdate").alias("d"),
        F.col("charttime").isNotNull().alias("has_time"),
        F.coalesce(F.col("charttime"), F.to_timestamp_ntz(F.lit(_NO_TIME))).alias("t"),
        F.col("row_id").alias("r"),
        F.col(text).alias("x"),
    )
    parts = F.array_sort(F.collect_list(F.when(F.col(text).isNotNull(), key)))
    return F.when(F.size(parts) > 0, F.array_join(F.transform(parts, lambda p: p["x"]), ""))


def _match(notes: DataFrame, stays: DataFrame, lo: Column, hi: Column) -> DataFrame:
    n, s = notes.alias("n"), stays.alias("s")
    cond = [F.col("n.subject_id") == F.col("s.subject_id"), F.col("n.hadm_id") == F.col("s.hadm_id"),
            F.col("n.chartstart") >= lo, F.col("n.chartstart") <= hi]
    return n.join(s, cond, "inner").select(
        *[F.col(f"s.{c}").alias(c) for c in stays.columns],
        *[F.col(f"n.{c}").alias(c) for c in ["row_id", "chartdate", "charttime", "text"]])


def notes_snapshot(notes: DataFrame, snapshot: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """One document per admission of the population from notes within ``hours`` of the snapshot time."""
    w = F.expr(f"INTERVAL {hours} HOURS")
    stays = snapshot.select("subject_id", "hadm_id", "labdate")
    matched = _match(notes, stays, F.col("s.labdate") - w, F.col("s.labdate") + w)
    docs = matched.groupBy("subject_id", "hadm_id").agg(joined_text().alias("echo_ecg"))
    return (snapshot.select("subject_id", "hadm_id").distinct()
            .join(docs, ["subject_id", "hadm_id"], "left").select("subject_id", "hadm_id", "echo_ecg"))


def _stay_matches(notes: DataFrame, stays: DataFrame) -> DataFrame:
    s = stays.select("subject_id", "hadm_id", "icustay_id", "intime", "outtime")
    return _match(notes, s, F.col("s.intime"), F.col("s.outtime"))


def notes_stay(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """One document per stay from notes dated within [intime, outtime] (stays carry intime/outtime)."""
    keys = ["subject_id", "hadm_id", "icustay_id"]
    docs = _stay_matches(notes, stays).groupBy(*keys).agg(joined_text().alias("echo_ecg"))
    return stays.select(*keys).join(docs, keys, "left").select(*keys, "echo_ecg")


def notes_daily(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """One document per stay and chart date having at least one matched note."""
    keys = ["subject_id", "hadm_id", "icustay_id", "chartdate"]
    return _stay_matches(notes, stays).groupBy(*keys).agg(joined_text().alias("echo_ecg"))


def note_corpus(notes: DataFrame, icustays: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Topic-model corpus: one document per admission from notes within [intime - h, outtime + h] of any stay."""
    w = F.expr(f"INTERVAL {hours} HOURS")
    s = icustays.select("subject_id", "hadm_id", "intime", "outtime")
    matched = _match(notes, s, F.col("s.intime") - w, F.col("s.outtime") + w)
    return matched.groupBy("subject_id", "hadm_id").agg(joined_text().alias("document"))


def note_tokens(corpus: DataFrame, text_col: str = "document", stop_words: list[str] | None = None) -> DataFrame:
    """Word tokens of each document in text order (see :func:`wardlight.functions.text.tokens`)."""
    return corpus.select("subject_id", "hadm_id", tokens(text_col, stop_words).alias("tokens"))


def token_normalised(token_docs: DataFrame) -> DataFrame:
    """Tokens reduced to their stems, so inflected forms share one term; each distinct word of a batch is stemmed once."""
    def run(batches):
        for batch in batches:
            tokens = batch.column(2)
            words = tokens.flatten().dictionary_encode()
            stems = pa.array([stem(w) for w in words.dictionary.to_pylist()], pa.string()).take(words.indices)
            ends = np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())]).astype(np.int32)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, stems)],
                                  names=["subject_id", "hadm_id", "tokens"])

    filled = token_docs.select("subject_id", "hadm_id", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))
    return filled.mapInArrow(run, filled.schema)


def bag_of_words(token_docs: DataFrame) -> DataFrame:
    """Occurrences of each token in each document (documents without tokens give no row)."""
    return (token_docs.select("subject_id", "hadm_id", F.explode("tokens").alias("token"))
            .groupBy("subject_id", "hadm_id", "token").agg(F.count(F.lit(1)).alias("count")))


def vocabulary(bow: DataFrame) -> DataFrame:
    """Every distinct token with its document count and total occurrences."""
    return bow.groupBy("token").agg(F.count(F.lit(1)).alias("doc_count"), F.sum("count").alias("term_count"))


# Reference SQL (DuckDB) stating what the note operators return over the raw tables.
ECHO_ECG_NOTES_SQL = f"""
SELECT row_id, subject_id, hadm_id, chartdate, charttime, text, CAST(chartdate AS TIMESTAMP) AS chartstart
FROM (SELECT DISTINCT ON (row_id) * FROM noteevents) n
WHERE category IN ({", ".join("'" + c + "'" for c in ECHO_ECG_CATEGORIES)}) AND iserror IS NULL
"""

JOINED_TEXT_SQL = "string_agg(m.text, '' ORDER BY m.chartdate, m.charttime NULLS FIRST, m.row_id)"


def notes_snapshot_sql(snapshot_sql: str, hours: int = WINDOW_HOURS) -> str:
    """One document per admission of ``snapshot_sql`` (stays with their labdate)."""
    return f"""
WITH snap AS ({snapshot_sql}),
m AS (
  SELECT s.subject_id, s.hadm_id, n.row_id, n.chartdate, n.charttime, n.text
  FROM snap s JOIN ({ECHO_ECG_NOTES_SQL}) n ON n.subject_id = s.subject_id AND n.hadm_id = s.hadm_id
   AND n.chartstart >= s.labdate - INTERVAL {hours} HOUR AND n.chartstart <= s.labdate + INTERVAL {hours} HOUR
)
SELECT a.subject_id, a.hadm_id, {JOINED_TEXT_SQL} AS echo_ecg
FROM (SELECT DISTINCT subject_id, hadm_id FROM snap) a
LEFT JOIN m ON m.subject_id = a.subject_id AND m.hadm_id = a.hadm_id
GROUP BY a.subject_id, a.hadm_id
"""


def _stay_matches_sql(stays_sql: str) -> str:
    return f"""
st AS (
  SELECT s.subject_id, s.hadm_id, s.icustay_id, i.intime, i.outtime
  FROM ({stays_sql}) s JOIN icustays i ON i.icustay_id = s.icustay_id
), m AS (
  SELECT s.subject_id, s.hadm_id, s.icustay_id, n.row_id, n.chartdate, n.charttime, n.text
  FROM st s JOIN ({ECHO_ECG_NOTES_SQL}) n ON n.subject_id = s.subject_id AND n.hadm_id = s.hadm_id
   AND n.chartstart >= s.intime AND n.chartstart <= s.outtime
)"""


def notes_stay_sql(stays_sql: str) -> str:
    return f"""
WITH {_stay_matches_sql(stays_sql)}
SELECT st.subject_id, st.hadm_id, st.icustay_id, {JOINED_TEXT_SQL} AS echo_ecg
FROM st LEFT JOIN m ON m.icustay_id = st.icustay_id
GROUP BY st.subject_id, st.hadm_id, st.icustay_id
"""


def notes_daily_sql(stays_sql: str) -> str:
    return f"""
WITH {_stay_matches_sql(stays_sql)}
SELECT m.subject_id, m.hadm_id, m.icustay_id, m.chartdate, {JOINED_TEXT_SQL} AS echo_ecg
FROM m GROUP BY m.subject_id, m.hadm_id, m.icustay_id, m.chartdate
"""


NOTE_CORPUS_SQL = f"""
WITH m AS (
  SELECT i.subject_id, i.hadm_id, n.row_id, n.chartdate, n.charttime, n.text
  FROM icustays i JOIN ({ECHO_ECG_NOTES_SQL}) n ON n.subject_id = i.subject_id AND n.hadm_id = i.hadm_id
   AND n.chartstart >= i.intime - INTERVAL {WINDOW_HOURS} HOUR
   AND n.chartstart <= i.outtime + INTERVAL {WINDOW_HOURS} HOUR
)
SELECT m.subject_id, m.hadm_id, {JOINED_TEXT_SQL} AS document
FROM m GROUP BY m.subject_id, m.hadm_id
"""


def tokens_sql(text: str) -> str:
    """Token list of a text column, as :func:`wardlight.functions.text.tokens`."""
    stops = string_list_sql(STOP_WORDS)
    keep = (f"length(x) >= {MIN_TOKEN_CHARS} AND length(x) <= {MAX_TOKEN_CHARS} "
            f"AND length(x) >= {MIN_KEPT_CHARS} AND NOT list_contains({stops}, x)")
    return (f"coalesce(list_filter(regexp_extract_all(lower({text}), '\\p{{L}}+'), lambda x: {keep}), "
            f"CAST([] AS VARCHAR[]))")


NOTE_TOKENS_SQL = f"""
SELECT subject_id, hadm_id, {tokens_sql('document')} AS tokens FROM ({NOTE_CORPUS_SQL}) c
"""

BAG_OF_WORDS_SQL = f"""
SELECT subject_id, hadm_id, token, count(*) AS count
FROM (SELECT subject_id, hadm_id, unnest(tokens) AS token FROM ({NOTE_TOKENS_SQL}) t) u
GROUP BY subject_id, hadm_id, token
"""

VOCABULARY_SQL = f"""
SELECT token, count(*) AS doc_count, CAST(sum(count) AS BIGINT) AS term_count
FROM ({BAG_OF_WORDS_SQL}) b GROUP BY token
"""
