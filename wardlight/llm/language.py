"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  For every bit a binary classifier tells the languages with a one from
those with a zero, by the letter triples of the text.  A text gets the language whose codeword fits the classifiers'
answers best, each weighted by its loss, so single wrong bits are outvoted.  If the runner-up is almost as close,
the prediction is flagged as ambiguous.

The classifiers are log-odds of triples, learned from counts over all labelled texts; the count table has a fixed
size for each language.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import corpus_table

FEATURES = 1 << 16
AMBIGUOUS = 0.6  # least score of a clear prediction
_SLICE = 1 << 20  # characters of a text handled at once


@cache
def _is_letter() -> np.ndarray:
    """``str.isalpha`` of every code point, so that whole texts are looked up at once."""
    return np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), dtype=bool)


def triples(text: str | None) -> np.ndarray:
    """Hashed letter triples of ``text`` in lower case; anything but letters counts as one space."""
    parts = []
    for i in range(0, len(text or ""), _SLICE):
        codes = np.frombuffer(f" {text[i:i + _SLICE].lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _is_letter().take(codes)
        kept = letter | np.append(True, letter[:-1])  # letters, the first space and one space after each word
        codes = np.where(letter, codes, ord(" "))[kept].astype(np.uint64)
        mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
        parts.append(((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64))
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """One row of bits for each language: all ways to split them in two if these are few, else random ones far apart."""
    if languages < 2:
        return np.ones((languages, 1), dtype=bool)
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return (splits[None, :] >> np.arange(languages)[:, None] & 1).astype(bool)
    rng, size = np.random.default_rng(seed), 15 * int(np.ceil(np.log2(languages)))
    drawn = [rng.random((languages, size)) < 0.5 for _ in range(50)]
    return max(drawn, key=lambda w: (w[:, None] != w[None]).sum(axis=2)[np.triu_indices(languages, 1)].min())


class LanguageModel:
    """Bit classifiers and codewords of the languages whose triple counts it is given."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.words = languages, codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        sides = [(shares[bits].mean(axis=0), shares[~bits].mean(axis=0) if (~bits).any() else shares.mean(axis=0))
                 for bits in self.words.T]
        self.weights = np.stack([np.log(one) - np.log(zero) for one, zero in sides], axis=1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score): ``und`` and 0 without letters; a score of 0.5 is a tie with the runner-up."""
        found = triples(text)
        if not len(found) or not self.languages:
            return "und", 0.0
        margins = sum(self.weights.take(found[i:i + _SLICE], axis=0).sum(axis=0) for i in range(0, len(found), _SLICE))
        margins /= np.sqrt(len(found))  # neighbouring triples overlap, so they don't count in full
        losses = np.logaddexp(0, -np.where(self.words, margins, -margins)).sum(axis=1)
        best, *others = np.argsort(losses, kind="stable")
        gap = losses[others[0]] - losses[best] if others else np.inf
        return self.languages[best], float(1 / (1 + np.exp(-gap)))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` (text, lang) that have a language."""
    def run(batches):
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                n = np.zeros(FEATURES, dtype=np.int64)
                for text, own in zip(texts, langs, strict=True):
                    if own == lang:
                        np.add.at(n, triples(text), 1)
                feature = n.nonzero()[0]
                yield pa.record_batch([pa.array([lang] * len(feature), pa.string()), pa.array(feature), pa.array(n[feature])],
                                      names=["lang", "feature", "n"])

    counted = (docs.select("text", "lang").filter("lang IS NOT NULL").mapInArrow(run, "lang string, feature long, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), FEATURES))
    counts[np.searchsorted(languages, counted["lang"]), counted["feature"].to_numpy(np.int64)] = counted["n"]
    return LanguageModel(languages, counts)


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for each row of ``docs``; the text alone decides.

    Null texts and texts without a letter are ``und`` with score 0, flagged as ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            scores = [score for _, score in found]
            yield pa.record_batch([batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                                   pa.array(scores, pa.float64()), pa.array([s < AMBIGUOUS for s in scores], pa.bool_())],
                                  names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of the documents of ``folder``; a third of them, drawn by id, is held out from learning."""
    docs = corpus_table(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.filter(~F.coalesce(held_out, F.lit(False))))
    return identified(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                          "lang_pred", "score", "ambiguous")
