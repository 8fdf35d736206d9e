"""Probability of texts under a subword lattice.

A word can be spelled with the pieces of a tokenizer's vocabulary in many ways.  Its probability sums over all of
them: a forward recursion in log space runs over the lattice of pieces, each weighted by its score.  The scores
are the pieces' shares in the words of the learning texts.  A word seen there is itself a piece of the lattice, with
its own count less a discount; the discounts make up the weight of spelling a word from smaller pieces.

Word counts grow with the corpus and stay distributed.  Each different word is scored once.  The most frequent ones,
a fixed number, are looked up while reading the texts; all others are joined, and as none of them is frequent,
no join key is crowded.
"""

from __future__ import annotations

import os
from collections import Counter
from itertools import compress
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlight.llm.corpus import corpus_table, folded_words, most_frequent, stored

FREQUENT = 200_000
_COUNTED_AT_ONCE = 500_000  # different words that a task counts before it passes them on
_END = b""  # the end of a text counts as a word
_END_SHARE = 1e-3  # probability of the end before anything is learned
_NEVER = float("-inf")


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, c): occurrences of each word, text ends included, in all texts and in those where ``learn`` is true."""
    def run(batches):
        def rows(flag, counted):
            return pa.record_batch([pa.array(counted.keys(), pa.binary()), pa.array(counted.values(), pa.int64()),
                                    pa.array([n * flag for n in counted.values()], pa.int64())], names=["word", "n", "c"])

        counters = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counted = counters[bool(learn)]
                counted.update(folded_words(text))
                counted[_END] += 1
                if len(counted) > _COUNTED_AT_ONCE:
                    yield rows(bool(learn), counted)
                    counted.clear()
        yield from (rows(flag, counted) for flag, counted in counters.items() if counted)

    counted = docs.select(F.col("text").cast("binary"), "learn").mapInArrow(run, "word binary, n long, c long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


class Lattice:
    """Spelling of words with the pieces of a unigram vocabulary (piece -> count)."""

    def __init__(self, counts: dict[bytes, float], words: float):
        # Single bytes spell anything, so every word has a way through the lattice.
        for byte in range(256):
            counts[bytes([byte])] = counts.get(bytes([byte]), 0) + 0.5
        total = sum(counts.values())
        last = min(max(words / total, 1e-3), 1 - 1e-3)  # share of pieces that end their word
        self.scores = {piece: log(n / total) + log(1 - last) for piece, n in counts.items() if n > 0}
        self.longest = max(map(len, self.scores))
        self.ending = log(last) - log(1 - last)

    def log_probability(self, word: bytes) -> float:
        """Natural log of the probability of ``word``, over all its segmentations."""
        get, forward = self.scores.get, [0.0]
        for end in range(1, len(word) + 1):
            arcs = []
            for start in range(max(0, end - self.longest), end):
                score = get(word[start:end])
                if score is not None:
                    arcs.append(forward[start] + score)
            top = max(arcs)
            forward.append(top + log(sum([exp(a - top) for a in arcs])) if len(arcs) > 1 else top)
        return forward[-1] + self.ending if word else _NEVER


def learned_lattice(counts: DataFrame, vocabulary: str) -> Lattice:
    """Score the pieces of a sentencepiece vocabulary by their use in the different words learned from."""
    def run(batches):
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        used = np.zeros(pieces.get_piece_size() + 1, dtype=np.int64)
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            used[-1] += len(words)
            for ids in pieces.encode(words, num_threads=1):
                for i in ids:
                    used[i] += 1
        found = np.flatnonzero(used)
        yield pa.record_batch([pa.array(found), pa.array(used[found])], names=["piece", "n"])

    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    size, scores, words = pieces.get_piece_size(), Counter(), 0
    for piece, n in (counts.filter("c > 0 AND length(word) > 0").select("word").mapInArrow(run, "piece long, n long")
                     .groupBy("piece").agg(F.sum("n")).collect()):
        if piece == size:
            words = n
        elif pieces.is_byte(piece):
            scores[bytes([int(pieces.id_to_piece(piece)[3:5], 16)])] += n
        elif text := pieces.id_to_piece(piece).removeprefix("▁"):
            scores[text.encode()] += n
    return Lattice(dict(scores), words)


def word_scores(counts: DataFrame, lattice: Lattice) -> tuple[DataFrame, int, int]:
    """(word, n, c, base, score) with log10 probabilities, and the number of words and of different words learned."""
    total, distinct, once, twice = counts.filter("c > 0").agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    shared = counts.sparkSession.sparkContext.broadcast(lattice)

    def run(batches):
        lattice = shared.value
        for batch in batches:
            spelled = [log(_END_SHARE) if w == _END else lattice.log_probability(w) + log(1 - _END_SHARE)
                       for w in batch.column(0).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(spelled, pa.float64())], names=[*batch.schema.names, "spelled"])

    spelled = counts.select("word", "n", "c").mapInArrow(run, "word binary, n long, c long, spelled double")
    if total:
        # In log space, as long words have probabilities too small for a double.
        rest = F.col("spelled") + log(discount * distinct / total)
        own = F.log((F.col("c") - discount) / total)
        score = F.when(F.col("c") == 0, rest).otherwise(F.greatest(own, rest) + F.log1p(F.exp(-F.abs(own - rest))))
    else:
        score = F.col("spelled")
    base = F.log10((F.col("c") + 1) / F.lit(float(total + distinct + 1)))
    return spelled.select("word", "n", "c", base.alias("base"), (score / log(10)).alias("score")), total, distinct


def text_scores(docs: DataFrame, learn: Column, vocabulary: str, frequent: int = FREQUENT) -> DataFrame:
    """Score every text of ``docs`` by a model of those where ``learn`` is true.

    Returns doc_id, n_tokens (words and the end), n_known (those learned), train_tokens, base_score (log10 probability
    by single word counts with one added) and score (log10 probability by the lattice).  A null or empty text
    is its end alone.  Repeated rows are scored and learned from each; an empty table gives an empty table.

    vocabulary: path of a sentencepiece model, readable on every worker.
    """
    docs = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("binary"))
    counts = stored(word_counts(docs))
    scored, total, _ = word_scores(counts, learned_lattice(counts, vocabulary))
    scored = stored(scored)
    head = most_frequent(scored, frequent).toPandas()
    # The last row stands for words that are not looked up here.
    table = np.vstack([np.stack([head["c"] > 0, head["base"], head["score"]], axis=1).astype(float), np.zeros((1, 3))])
    known = docs.sparkSession.sparkContext.broadcast(({bytes(w): i for i, w in enumerate(head["word"])}, table))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")

    def run(batches):
        places, table = known.value
        for batch in batches:
            sums, rare = [], []
            for text in batch.column(2).to_pylist():
                words = [*folded_words(text), _END]
                at = np.fromiter(map(places.get, words, [-1] * len(words)), dtype=np.int64, count=len(words))
                sums.append((len(words), *table[at].sum(axis=0)))
                rare.append(list(compress(words, at < 0)))
            n, seen, base, score = zip(*sums, strict=True) if sums else [[]] * 4
            yield pa.record_batch([*batch.columns[:2], pa.array(n, pa.int64()), pa.array(map(int, seen), pa.int64()),
                                   pa.array(base, pa.float64()), pa.array(score, pa.float64()), pa.array(rare, pa.list_(pa.binary()))],
                                  names=["doc_id", "row", "n_tokens", "seen", "base", "score", "rare"])

    counted = stored(rows.mapInArrow(run, "doc_id long, row long, n_tokens long, seen long, base double, score double, "
                                          "rare array<binary>"))
    rest = (counted.select("row", F.explode("rare").alias("word")).join(scored.drop("n"), "word").groupBy("row").agg(
        F.count_if(F.col("c") > 0).alias("more_seen"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score")))
    with_rest = [F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("seen", "base", "score")]
    return counted.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", with_rest[0].alias("n_known"), F.lit(total).cast(T.LongType()).alias("train_tokens"),
        with_rest[1].alias("base_score"), with_rest[2].alias("score"))


def vocabulary_file() -> str:
    """The sentencepiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents of ``folder``; one in seven, drawn by id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = text_scores(corpus_table(spark, folder), ~held_out, vocabulary_file())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
