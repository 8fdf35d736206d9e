"""Text quality by the perplexity of a character-level language model.

Two n-gram models with interpolated modified Kneser-Ney smoothing are trained, each on half of the trusted text, and
each judges the documents of the other half.  So all trusted text is learned, and no text is judged by a model that has
seen it.  Their units are
the bytes of the UTF-8 text, so it judges spelling, punctuation and layout in any language.  Every distinct
n-gram of the corpus gets its probability once, by joins of count tables; no table has to fit in one place.
The most frequent n-grams, a fixed number, are then looked up while reading the texts, the rest by a join.

A document is rejected if its perplexity lies outside fences drawn from the quartiles of all trusted documents of
its language: garbled text is too surprising, endlessly repeated text too little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlight.llm.corpus import corpus_table, most_frequent, stored

ORDER = 5
FREQUENT = 1 << 18
_COUNTED_AT_ONCE = 4 << 20  # bytes of text whose n-grams a task counts together
# Fences, in logarithms of perplexity: quartile distances beyond the quartiles, their least reach, and what is
# added for chance, divided by the root of the number of bytes.
FENCE, LEAST_REACH, CHANCE = 3.0, 0.15, 4.0


def _codes(text: bytes, order: int) -> np.ndarray:
    """The n-gram ending at each byte of ``text``, as an integer; before the text stand zero bytes."""
    padded = np.zeros(len(text) + order - 1, dtype=np.int64)
    padded[order - 1:] = np.frombuffer(text, dtype=np.uint8)
    codes = np.zeros(len(text), dtype=np.int64)
    for i in range(order):
        codes = (codes << 8) | padded[i:i + len(text)]
    return codes


def ngram_counts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n, learned): occurrences of each n-gram in all texts and in those where ``learn`` is true."""
    def counted(codes, learn):
        gram, n = np.unique(np.concatenate(codes), return_counts=True)
        return pa.record_batch([pa.array(gram), pa.array(n), pa.array(n * learn)], names=["gram", "n", "learned"])

    def run(batches):
        for batch in batches:
            waiting, sizes = {True: [], False: []}, {True: 0, False: 0}
            for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                waiting[learn].append(_codes(text or b"", order))
                sizes[learn] += len(text or b"")
                if sizes[learn] > _COUNTED_AT_ONCE:
                    yield counted(waiting[learn], learn)
                    waiting[learn], sizes[learn] = [], 0
            yield from (counted(codes, learn) for learn, codes in waiting.items() if codes)

    grams = docs.select(F.col("text").cast("binary"), "learn").mapInArrow(run, "gram long, n long, learned long")
    return grams.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What to take from counts of one, two, and three or more, from how many n-grams have small counts."""
    of = {r["c"]: r["count"] for r in counts.filter("c <= 4").groupBy("c").count().collect()}
    if not all(of.get(i) for i in (1, 2, 3, 4)):
        return 0.5, 1.0, 1.5
    share = of[1] / (of[1] + 2 * of[2])
    # Something is always taken, or a byte not seen after a context would be impossible.
    return tuple(min(max(i - (i + 1) * share * of[i + 1] / of[i], 0.1), float(i)) for i in (1, 2, 3))


def ngram_scores(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n, score): natural log probability of each n-gram's last byte after the bytes before it."""
    learned = {order: stored(counts.filter("learned > 0").select("gram", F.col("learned").alias("c")))}
    needed = {order: counts.select("gram")}
    for k in range(order - 1, 0, -1):
        # A shorter n-gram counts once for each different byte seen before it.
        learned[k] = stored(learned[k + 1].groupBy(_suffix(k + 1).alias("gram")).agg(F.count("*").alias("c")))
        needed[k] = needed[k + 1].select(_suffix(k + 1).alias("gram")).distinct()

    lower = None
    for k in range(1, order + 1):
        d1, d2, d3 = _discounts(learned[k])
        discount = F.when(F.col("c") == 1, d1).when(F.col("c") == 2, d2).otherwise(d3)
        contexts = learned[k].groupBy(F.shiftright("gram", 8).alias("context")).agg(
            F.sum("c").alias("total"), F.sum(discount).alias("freed"))
        found = (needed[k].join(learned[k], "gram", "left").withColumn("context", F.shiftright("gram", 8))
                 .join(contexts, "context", "left"))
        if lower is None:
            found = found.withColumn("shorter", F.lit(1 / 256))
        else:
            found = found.withColumn("suffix", _suffix(k)).join(
                lower.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter")), "suffix")
        p = F.when(F.col("total").isNull(), F.col("shorter")).otherwise(
            (F.coalesce(F.col("c") - discount, F.lit(0.0)) + F.col("freed") * F.col("shorter")) / F.col("total"))
        lower = stored(found.select("gram", p.alias("p")))
    return stored(counts.select("gram", "n").join(lower, "gram").select("gram", "n", F.log("p").alias("score")))


def perplexities(docs: DataFrame, scores: DataFrame, order: int = ORDER, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` without text, but with n_bytes and perplexity (null without text)."""
    head = most_frequent(scores, frequent).select("gram", "score").toPandas().sort_values("gram")
    # No n-gram has the number -1; it keeps the table from being empty.
    known = docs.sparkSession.sparkContext.broadcast((np.append(-1, head["gram"].to_numpy(np.int64)),
                                                      np.append(0.0, head["score"].to_numpy(float))))
    # Rows are told apart by a number of their own, since ids may repeat.
    rows = docs.select(*(c for c in docs.columns if c != "text"), F.monotonically_increasing_id().alias("row"),
                       F.col("text").cast("binary"))
    added = ["n_bytes", "logs", "rare"]

    def run(batches):
        grams, logs = known.value
        for batch in batches:
            sizes, sums, rare = [], [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                codes = _codes(text or b"", order)
                at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
                hit = grams[at] == codes
                sizes.append(len(codes))
                sums.append(float(logs[at[hit]].sum()))
                rare.append(codes[~hit])
            new = [pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.record_batch([*batch.columns[:-1], *new], names=[*batch.schema.names[:-1], *added])

    schema = T.StructType(rows.schema.fields[:-1]).add("n_bytes", "long").add("logs", "double").add(
        "rare", T.ArrayType(T.LongType()))
    counted = stored(rows.mapInArrow(run, schema))
    rest = (counted.select("row", F.explode("rare").alias("gram")).join(scores, "gram")
            .groupBy("row").agg(F.sum("score").alias("rest")))
    total = F.col("logs") + F.coalesce("rest", F.lit(0.0))
    return counted.join(rest, "row", "left").withColumn(
        "perplexity", F.when(F.col("n_bytes") > 0, F.exp(-total / F.col("n_bytes")))).drop("row", "logs", "rare", "rest")


def judged(docs: DataFrame, labels: DataFrame, least_fenced: int = 6) -> DataFrame:
    """(doc_id, lang, n_bytes, perplexity, lowest, highest, keep) for each row of ``docs``.

    ``labels`` names the trusted documents (doc_id, quality 1, toxic not 1).  A hash of doc_id halves all documents; the
    trusted ones of either half train the model for the other, and all of them give the fences.  A language with fewer than
    ``least_fenced`` of them, and a null ``lang``, take the fences of all languages.  Null and empty texts have no perplexity
    and are rejected; if a half has no trusted text, nothing else is.  An empty table gives an empty table.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    trusted = stored(labels.filter("quality = 1 AND coalesce(toxic, 0) <> 1 AND doc_id IS NOT NULL").select("doc_id").distinct())
    marked = docs.select("doc_id", "lang", "text", half.alias("half")).join(
        F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))

    def judged_by_others(number: int) -> DataFrame:
        mine = F.col("half") == number
        scores = ngram_scores(stored(ngram_counts(marked.filter(mine | F.col("trusted")).select("text", (~mine).alias("learn")))))
        return perplexities(marked.filter(mine), scores)

    scored = stored(judged_by_others(0).unionByName(judged_by_others(1)))
    good = scored.filter("trusted AND perplexity IS NOT NULL")
    both = good.select("half").distinct().count() == 2

    surprise = F.log("perplexity")
    quartiles = [F.percentile_approx(surprise, q, 10_000).alias(name) for name, q in (("q1", 0.25), ("q3", 0.75))]
    fencing = good.filter(F.lit(both)).select("lang", "perplexity")
    overall = fencing.agg(*quartiles).first()
    by_language = fencing.groupBy("lang").agg(*quartiles, F.count("*").alias("n")).filter(F.col("n") >= least_fenced).drop("n")
    q1, q3 = (F.coalesce(q, F.lit(overall[q]).cast("double")) for q in ("q1", "q3"))
    reach = F.greatest(FENCE * (q3 - q1), F.lit(LEAST_REACH)) + CHANCE / F.sqrt(F.greatest("n_bytes", F.lit(1)))
    lowest, highest = F.exp(q1 - reach), F.exp(q3 + reach)
    inside = F.coalesce(F.col("perplexity").between(lowest, highest), lowest.isNull())
    return scored.join(F.broadcast(by_language), "lang", "left").select(
        "doc_id", "lang", "n_bytes", "perplexity", lowest.alias("lowest"), highest.alias("highest"),
        (F.col("perplexity").isNotNull() & inside).alias("keep"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the documents of ``folder`` by a model of those labelled as good."""
    return judged(corpus_table(spark, folder), corpus_table(spark, folder, "labels"))


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones.  Rows without doc_id stay; rows that repeat one go together."""
    rejected = judged(docs, labels).filter(~F.col("keep")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
