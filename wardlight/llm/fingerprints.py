"""Document fingerprints by one-permutation MinHash.

All five-word shingles of a text are hashed once.  The hash's upper part deals a shingle to one of ``BINS`` bins,
and each bin keeps its smallest hash.  Bins without a shingle borrow from a filled one, chosen by a random
sequence that depends on the bin alone (optimal densification), so equal bins of two texts stay likely in
proportion to their Jaccard similarity.  Of each bin only the low eight bits are kept; the chance that different
bins agree in them is taken out of the estimate.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import corpus_table, folded_words
from wardlight.llm.rolling import BASE, mixed, StretchHashes

SHINGLE_WORDS = 5
BINS = 256
_DOCS_PER_PART, _MOST_PARTS = 2_000, 10_000  # parts that neighbours in order of doc_id are dealt to
_ASKED_AT_ONCE = 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _utf8(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of all word shingles; of the whole text if it has fewer words, none without words."""
    words = folded_words(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(words) + b" "
    ends = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    k = min(shingle_words, len(words))
    return StretchHashes(joined).of(starts[:len(starts) - k + 1], ends[k - 1:])


@cache
def _lenders(bins: int, turn: int) -> np.ndarray:
    """For each bin, the bins it asks in one turn when it is empty."""
    bin_number = np.arange(bins, dtype=np.uint64)[:, None]
    attempt = np.arange(1, _ASKED_AT_ONCE + 1, dtype=np.uint64)[None, :] + np.uint64(turn * _ASKED_AT_ONCE)
    return (mixed(bin_number * np.uint64(0x100000001B3) + attempt * BASE) % np.uint64(bins)).astype(np.int64)


def minhash(hashes: np.ndarray, bins: int = BINS) -> bytes:
    """Fingerprint of a set of shingle hashes: the low eight bits of each bin's smallest; zeros for an empty set."""
    if not len(hashes):
        return bytes(bins)
    shift = np.uint64(64 - (bins - 1).bit_length())
    least = np.full(bins, _EMPTY)
    np.minimum.at(least, (hashes >> shift).astype(np.int64), hashes)
    filled = least != _EMPTY
    empty, turn = np.flatnonzero(~filled), 0
    while len(empty):
        asked = _lenders(bins, turn)[empty]
        lent = filled[asked]
        found = lent.any(axis=1)
        least[empty[found]] = least[asked[found, lent[found].argmax(axis=1)]]
        empty, turn = empty[~found], turn + 1
    return (least & np.uint64(255)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints, 0 to 1."""
    agree = np.mean(np.frombuffer(a, dtype=np.uint8) == np.frombuffer(b, dtype=np.uint8))
    return float(max(0.0, (agree - 1 / 256) / (1 - 1 / 256)))


def edited_text(text: str, following: str) -> tuple[str, str]:
    """``text`` with its last quarter replaced by as much of the start of ``following``: what stays, what comes."""
    size = len(text) // 4
    return text[:len(text) - size], following[:size]


def edited_hashes(hashes: np.ndarray, stays: str, comes: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Shingle hashes of ``stays + comes``, given those of a text that starts with ``stays``."""
    start = _utf8(stays)
    head, *words = start.rsplit(None, shingle_words) or [b""]
    if len(words) < shingle_words:
        return shingle_hashes(start + _utf8(comes), shingle_words)
    # Only shingles that reach the last word, which may go on, or lie beyond it are new.
    gap = b" " if start[-1:].isspace() else b""
    return np.concatenate([hashes[:len(folded_words(head))],
                           shingle_hashes(b" ".join(words) + gap + _utf8(comes), shingle_words)])


def _with_successors(docs: DataFrame) -> DataFrame:
    """Deal the documents to parts by ranges of doc_id, each sorted and followed by the next part's first document.

    Columns: part, borrowed (true for that extra document), doc_id, text.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("place"))
    parts = min(_MOST_PARTS, 1 + ids.count() // _DOCS_PER_PART)
    cuts = sorted(set(ids.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    ranges = Bucketizer(splits=[-np.inf, *(cuts or [0.0]), np.inf], inputCol="place", outputCol="part", handleInvalid="keep")
    dealt = ranges.transform(docs.select("doc_id", "text", F.col("doc_id").cast("double").alias("place"))).select(
        "doc_id", "text", F.coalesce("part", F.lit(float(len(cuts) + 9))).alias("part"))  # rows without id stand last

    firsts = sorted((r["part"], r["first"]) for r in dealt.groupBy("part").agg(F.min("doc_id").alias("first")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]  # the first one follows the last
    follows = F.broadcast(docs.sparkSession.createDataFrame(before, "doc_id long, before double"))
    copies = F.array(F.struct("part", F.lit(False).alias("borrowed")),
                     F.struct(F.col("before").alias("part"), F.lit(True).alias("borrowed")))
    return (dealt.join(follows, dealt["doc_id"].eqNullSafe(follows["doc_id"]), "left").select(
                F.inline(F.filter(copies, lambda c: c["part"].isNotNull())), dealt["doc_id"], "text")
            .repartition(max(1, len(firsts)), "part").sortWithinPartitions("part", "borrowed", F.asc_nulls_last("doc_id"), "text"))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bins: int = BINS) -> DataFrame:
    """Fingerprint each document and, as a test of how well fingerprints tell likeness, an edited version of it.

    In the edited text the last quarter (rounded down) is replaced by as many characters, or all, from the start
    of the next document in order of doc_id; the first follows the last.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (two hexadecimal digits a bin), near_edited and near_next (estimated
    likeness to the edited text and to the next document).  A null text counts as empty; two empty texts have a
    likeness of 1.  Rows without doc_id stand last; rows that repeat one follow each other.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches):
        part = last = None  # the document that waits for its successor
        for batch in batches:
            rows = []
            for own_part, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last is None and borrowed:
                    continue  # further rows of a borrowed document that repeats
                text = text or ""
                hashes = shingle_hashes(_utf8(text), shingle_words)
                printed = minhash(hashes, bins)
                if last is not None and part == own_part:
                    doc, before, seen, own = last
                    stays, comes = edited_text(before, text)
                    changed = minhash(edited_hashes(seen, stays, comes, shingle_words), bins)
                    rows.append((doc, len(before), hashlib.sha256(_utf8(stays + comes)).hexdigest(), own.hex(),
                                 changed.hex(), likeness(own, changed), likeness(own, printed)))
                part, last = own_part, None if borrowed else (doc_id, text, hashes, printed)
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return _with_successors(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the documents of ``folder``."""
    return fingerprints(corpus_table(spark, folder))
