"""Benchmark passages in training documents, found by a random-walk embedding of edit distance.

The embedding reads a sequence of words with a pointer: each step notes the word under the pointer, then
moves on or stays, as a random function of step and word tells.  Two sequences that differ by a few inserted,
missing or changed words soon walk in step again, so they agree at most steps: edit distance becomes Hamming
distance.  Keys made of the words noted at a few random steps then bring a passage and its item together,
and several keys from several walks make it likely that one is untouched by the edits.

Every window of a document that is as long as an item is embedded, unless it cannot be close to one: an edit
spoils at most three runs of three words, so a close window must keep a certain number of runs that occur in
items.  Windows that share a key with an item are confirmed by exact edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import corpus_table

TOLERANCE = 0.2  # edited words as a share of the item's
KEYS_PER_WALK = 4
ITEMS_AT_ONCE = 50_000  # items held by a worker; more are searched in turns
_SIZE_STEP = 1.2  # items up to this much longer share one window length
_WORD = re.compile(r"\w+")


def _walks_and_steps(size: int) -> tuple[int, int]:
    """Walks over a window of so many words, and steps that a key takes from one.

    Over a longer window more edits push a walk out of step, so it takes more keys, or shorter ones, to find as many
    passages.  Shorter keys bring few false candidates there, since few windows hold enough runs of a long item.
    """
    return (7, 4) if size < 32 else (4 + size // 16, 3)


def _next_length(size: int) -> int:
    return int(max(size + 1, size * _SIZE_STEP))


def _window_length(words: int) -> int:
    """The largest window length that an item of so many words fills."""
    size = 1
    while _next_length(size) <= words:
        size = _next_length(size)
    return size


class ItemIndex:
    """Keys of the items of one block, and the search for their passages in a text."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float = TOLERANCE, seed: int = 1):
        self.tolerance = tolerance
        self.codes: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        for item_id, text in items:
            words = _WORD.findall((text or "").lower())
            if words:
                codes = [self.codes.setdefault(w, len(self.codes) + 1) for w in words]
                self.items.append((item_id, np.array(codes, dtype=np.int64)))
        self.by_size: dict[int, list[int]] = {}
        for i, (_, codes) in enumerate(self.items):
            self.by_size.setdefault(_window_length(len(codes)), []).append(i)
        # Runs of three words in items, and the window lengths of those items as bits.
        runs = {size: np.unique(np.concatenate([self._runs(self.items[i][1]) for i in members]))
                for size, members in self.by_size.items()}
        self.runs = np.unique(np.concatenate([np.zeros(1, dtype=np.int64), *runs.values()]))
        self.run_sizes = np.zeros(len(self.runs), dtype=np.int64)
        for bit, own in enumerate(runs.values()):
            self.run_sizes[np.searchsorted(self.runs, own)] |= 1 << bit
        self.seed = seed

    def _runs(self, codes: np.ndarray) -> np.ndarray:
        """Each three words in a row as one number."""
        base = len(self.codes) + 1
        return (codes[:-2] * base + codes[1:-1]) * base + codes[2:]

    @cached_property
    def tables(self) -> dict[int, list[tuple]]:
        """By window length: for each walk, the moves and, for each key, its steps and the items under each value."""
        rng, tables = np.random.default_rng(self.seed), {}
        for size, members in self.by_size.items():
            rows = np.stack([self.items[i][1][:size] for i in members])
            tables[size] = []
            walks, steps_per_key = _walks_and_steps(size)
            for _ in range(walks):
                # The walk takes two steps a word on average, so this many stay within the window.
                moves = rng.integers(1, 1 << 62, size=2 * size, dtype=np.int64) | 1
                noted = self._walk(rows, moves)
                keys = []
                for _ in range(KEYS_PER_WALK):
                    steps = np.sort(rng.choice(2 * size, size=min(steps_per_key, 2 * size), replace=False))
                    under: dict[int, list[int]] = {}
                    for value, item in zip(self._join(noted[:, steps]).tolist(), members, strict=True):
                        under.setdefault(value, []).append(item)
                    keys.append((steps, np.array(sorted(under), dtype=np.int64), under))
                tables[size].append((moves, keys))
        return tables

    @staticmethod
    def _walk(rows: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Words noted at each step, one row for each sequence; 0 past the end."""
        padded = np.concatenate([rows, np.zeros((len(rows), 1), dtype=np.int64)], axis=1)
        at, line, noted = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), []
        for move in moves:
            word = padded[line, at]
            noted.append(word)
            at = np.minimum(at + (((word + 1) * move >> 40) & 1), rows.shape[1])
        return np.stack(noted, axis=1)

    @staticmethod
    def _join(words: np.ndarray) -> np.ndarray:
        value = np.zeros(len(words), dtype=np.int64)
        for column in words.T:
            value = (value ^ column) * 0x5851F42D4C957F2D + 0x14057B7EF767814F
        return value

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, first word, end word, edits) of each confirmed passage, one for each item and place."""
        words = _WORD.findall((text or "").lower())
        codes = np.fromiter(map(self.codes.get, words, [0] * len(words)), dtype=np.int64, count=len(words))
        inside = np.flatnonzero((codes[:-2] > 0) & (codes[1:-1] > 0) & (codes[2:] > 0))
        runs = self._runs(codes)[inside]
        at = np.searchsorted(self.runs, runs) % len(self.runs)
        known = self.runs[at] == runs
        places, sizes = inside[known], self.run_sizes[at[known]]
        found: dict[int, list[tuple[int, int, int]]] = {}
        tried: dict[int, list[int]] = {}
        for bit, (size, walks) in enumerate(self.tables.items()):
            # An item may be longer than its window by the size step, and all its edits may fall into the window.
            slack = int(self.tolerance * _next_length(size))
            least = max(size - 2 - 3 * slack, 0)
            own = places[sizes >> bit & 1 == 1]
            # A passage that lacks words may be shorter than the window and end the text.
            padded = np.concatenate([codes, np.zeros(slack, dtype=np.int64)])
            if not len(codes) or len(padded) < size or len(own) < least:
                continue
            last = len(padded) - size  # the last window's start
            kept = np.searchsorted(own, np.arange(len(padded) + 1)) if least else np.zeros(len(padded) + 1, dtype=int)
            starts = np.flatnonzero(kept[max(size - 2, 0):][:last + 1] - kept[:last + 1] >= least)
            for part in np.array_split(starts, len(starts) // 20_000 + 1) if len(starts) else ():
                self._confirm(codes, padded, part, size, walks, found, tried)
        return [(self.items[i][0], *span) for i, spans in sorted(found.items()) for span in _apart(spans)]

    def _confirm(self, codes: np.ndarray, padded: np.ndarray, starts: np.ndarray, size: int, walks: list[tuple],
                 found: dict, tried: dict) -> None:
        for moves, keys in walks:
            noted = self._walk(np.lib.stride_tricks.sliding_window_view(padded, size)[starts], moves)
            candidates: Counter[tuple[int, int]] = Counter()
            for steps, values, under in keys:
                joined = self._join(noted[:, steps])
                at = np.minimum(np.searchsorted(values, joined), len(values) - 1)
                for hit in np.flatnonzero(values[at] == joined):
                    candidates.update((item, int(starts[hit])) for item in under[int(joined[hit])])
            for (item, start), _ in sorted(candidates.items(), key=lambda c: (-c[1], c[0])):  # best aligned first
                # A search for the closest passage covers the starts around it too.
                near = int(self.tolerance * len(self.items[item][1])) // 2
                starts_tried = tried.setdefault(item, [])
                if all(abs(start - other) > near for other in starts_tried):
                    starts_tried.append(start)
                    self._verify(codes, item, start, found.setdefault(item, []))

    def _verify(self, codes: np.ndarray, item: int, start: int, spans: list[tuple[int, int, int]]) -> None:
        pattern = self.items[item][1]
        if any(first < start + len(pattern) and start < end and not edits for first, end, edits in spans):
            return
        slack = int(self.tolerance * len(pattern))
        low = max(0, start - slack)
        for first in (low + np.flatnonzero(codes[low:start + slack + 1] == pattern[0])).tolist():
            if np.array_equal(codes[first:first + len(pattern)], pattern):
                spans.append((first, first + len(pattern), 0))
                return
        edits, first, end = closest_passage(pattern, codes[low:start + len(pattern) + slack])
        if edits <= slack:
            spans.append((low + first, low + end, edits))


def _apart(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans with fewest edits that don't overlap, in order."""
    kept: list[tuple[int, int, int]] = []
    for first, end, edits in sorted(spans, key=lambda s: (s[2], s[0], s[1])):
        if all(end <= a or b <= first for a, b, _ in kept):
            kept.append((first, end, edits))
    return sorted(kept)


def closest_passage(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the part of ``text`` with the smallest edit distance to ``pattern``."""
    n = len(text)
    cost, start = np.zeros(n + 1, dtype=np.int64), np.arange(n + 1)
    steps = np.arange(n + 1)
    for i, word in enumerate(pattern, 1):
        # Change or keep a word, or leave out one of the pattern's; then words that only the text has.
        best, origin = cost + 1, start.copy()
        change = cost[:-1] + (text != word)
        better = change <= best[1:]
        best[1:][better], origin[1:][better] = change[better], start[:-1][better]
        best[0], origin[0] = i, 0
        reach = best - steps
        least = np.minimum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == least, steps, 0))
        cost, start = least + steps, origin[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


def benchmark_passages(docs: DataFrame, items: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Passages of ``docs`` that equal a benchmark item up to edits of single words.

    Returns doc_id, item_id, first_word, end_word (exclusive, counted in the document's words), edits, item_words.
    Words are runs of letters, digits and underscores, in lower case.  An item found twice in a document gives two
    rows; repeated documents and items give repeated rows.  Null and empty texts, on either side, match nothing;
    an item of fewer than 1/tolerance words has to occur unchanged.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, first_word long, end_word long, edits long, item_words long"
    blocks = 1 + items.count() // ITEMS_AT_ONCE
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        known = spark.sparkContext.broadcast([tuple(r) for r in rows])

        def run(batches, known=known):
            index = ItemIndex(known.value, tolerance)
            sizes = {item_id: len(codes) for item_id, codes in index.items}
            for batch in batches:
                hits = [(doc_id, *hit, sizes[hit[0]]) for doc_id, text in zip(
                    batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) for hit in index.search(text)]
                columns = zip(*hits, strict=True) if hits else [[]] * 6
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                      names=["doc_id", "item_id", "first_word", "end_word", "edits", "item_words"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the documents of ``folder``."""
    return benchmark_passages(corpus_table(spark, folder), corpus_table(spark, folder, "benchmark"))


def without_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage.  Rows without doc_id stay."""
    leaked = benchmark_passages(docs, items).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
