"""Exact removal of long strings that earlier documents hold already, by prefix-free parsing.

A suffix array of the whole corpus would bring equal strings together, but sorting every suffix is wasteful where text
repeats.  Instead a rolling hash cuts each text into phrases: windows of the wanted length whose smallest hash of
``TRIGGER`` bytes is the same form one phrase.  Equal windows have equal triggers wherever they stand, so they can only
meet in phrases with the same trigger.  The dictionary of different phrases is kept with the first document of each:

1. A phrase that an earlier document holds too is removed whole, without a look inside.
2. Different phrases with the same trigger may share windows.  Only for these, and only once for each different phrase,
   are the windows themselves brought in order and compared.

Texts are handled in blocks.  A block sends each different phrase once, to a part of the dictionary that the trigger
selects, and gets an answer for those that occur elsewhere; so a phrase that many documents share crowds no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import corpus_table, stored
from wardlight.llm.rolling import StretchHashes

LENGTH = 50
TRIGGER = 20
_BLOCK_BYTES = 4 << 20
_PART_BYTES = 16 << 20  # text whose phrases one part of the dictionary holds
_LAST = np.iinfo(np.int64).max  # stands for a missing doc_id
_ENTRIES = "block long, entries long, key binary, sub binary, doc binary, more binary"
_TRIGGER_BYTES = 6  # of a trigger's hash; phrases that share them by chance are compared in vain, but never wrongly


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: (block, docs, sizes, texts), the texts compressed together."""
    def run(batches):
        packer = zstandard.ZstdCompressor(level=3)

        def row(block, rows):
            ids, texts = zip(*rows, strict=True)
            return pa.record_batch([pa.array([block]), pa.array([ids], pa.list_(pa.int64())),
                                    pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                                    pa.array([packer.compress(b"".join(texts))], pa.binary())],
                                   names=["block", "docs", "sizes", "texts"])

        rows, size, block = [], 0, 0
        for batch in batches:
            for number, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block = block if rows else number  # a block is named after its first row
                rows.append((doc_id, text or b""))
                size += len(rows[-1][1])
                if size >= _BLOCK_BYTES:
                    yield row(block, rows)
                    rows, size = [], 0
        if rows:
            yield row(block, rows)

    numbered = docs.select(F.monotonically_increasing_id(), "doc_id", F.col("text").cast("binary"))
    return numbered.mapInArrow(run, "block long, docs array<long>, sizes array<long>, texts binary")


def _documents(row: dict) -> list[tuple[int | None, bytes]]:
    whole = zstandard.ZstdDecompressor().decompress(row["texts"]) if sum(row["sizes"]) else b""
    ends = np.cumsum(row["sizes"]).tolist()
    return [(doc, whole[end - size:end]) for doc, size, end in zip(row["docs"], row["sizes"], ends, strict=True)]


class Phrases:
    """The phrases of one text: first and last window, trigger and content hash of each."""

    def __init__(self, text: bytes, length: int, trigger: int):
        self.hashes, self.length = StretchHashes(text), length
        windows = len(text) - length + 1
        if windows <= 0:
            self.first = self.last = self.key = self.sub = np.zeros(0, dtype=np.int64)
            return
        starts = np.arange(len(text) - trigger + 1)
        least, span, wanted = self.hashes.of(starts, starts + trigger), 1, length - trigger + 1
        while span < wanted:
            step = min(span, wanted - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        self.first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        self.last = np.concatenate([self.first[1:], [windows]]) - 1
        self.key = (least[self.first] >> np.uint64(64 - 8 * _TRIGGER_BYTES)).view(np.int64)
        self.sub = self.hashes.of(self.first, self.last + length).view(np.int64)


def _packed(key: np.ndarray, sub: np.ndarray, doc: np.ndarray, more: np.ndarray) -> tuple[int, bytes, bytes, bytes, bytes]:
    """Number, keys, subs, documents in rising order and flags of some entries, in little room."""
    # Phrases have keys of six bytes and subs of eight, windows keys of eight and subs of four.
    width = _TRIGGER_BYTES if sub.itemsize == 8 else 8
    return (len(key), key.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(), sub.tobytes(), zstandard.compress(np.diff(doc, prepend=np.int64(0)).tobytes(), 1), np.packbits(more).tobytes())


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """key, sub, doc and more of all entries in the rows of ``table``, and the number of entries in each row."""
    sizes = table["entries"].to_numpy().astype(np.int64)
    key = np.zeros((sizes.sum(), 8), dtype=np.uint8)
    for keys, end, n in zip(table["key"].to_pylist(), np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
        key[end - n:end, :len(keys) // n] = np.frombuffer(keys, dtype=np.uint8).reshape(n, -1)
    key = key.view("<i8").ravel()
    sub = [np.frombuffer(s, dtype=f"i{len(s) // n}").astype(np.int64) for s, n in zip(table["sub"].to_pylist(), sizes.tolist(), strict=True)]
    doc = [np.cumsum(np.frombuffer(zstandard.decompress(d), dtype=np.int64)) for d in table["doc"].to_pylist()]
    more = [np.unpackbits(np.frombuffer(m, dtype=np.uint8), count=n) for m, n in zip(table["more"].to_pylist(), sizes, strict=True)]
    sub, doc = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (sub, doc))
    return key, sub, doc, np.concatenate([np.zeros(0, np.uint8), *more]) > 0, sizes


def _joined(key: np.ndarray, sub: np.ndarray) -> np.ndarray:
    return key ^ (sub.astype(np.int64) * np.int64(0x5851F42D4C957F2D))


def _sent(block: int, entries: list[tuple[np.ndarray, np.ndarray, int]], parts: int):
    """Each different entry of a block once, with its first document and whether it has a second, by dictionary part."""
    key, sub = (np.concatenate([e[i] for e in entries]) for i in (0, 1))
    doc = np.repeat([e[2] for e in entries], [len(e[0]) for e in entries])
    order = np.lexsort((doc, sub, key))
    key, sub, doc = key[order], sub[order], doc[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (sub[1:] != sub[:-1])])[:len(key)]
    at = np.flatnonzero(new)
    more = doc[np.append(at[1:], len(doc)) - 1] != doc[at] if len(at) else new
    part = (key[at].view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((doc[at], part))  # equal documents side by side take little room
    part, at, more = part[order], at[order], more[order]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])[:len(part) + 1])
    for a, b in zip(cuts, cuts[1:], strict=False):
        own = at[a:b]
        yield int(part[a]), block, *_packed(key[own], sub[own], doc[own], more[a:b])


_SENT = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("entries", pa.int64()), ("key", pa.binary()), ("sub", pa.binary()),
                   ("doc", pa.binary()), ("more", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _met_elsewhere(sent: DataFrame) -> DataFrame:
    """Answers to each block: its entries that other documents hold, or whose key comes with another sub.

    Columns: block, key, sub, doc (the first of all documents with the entry), more (whether the key has several subs).
    """
    answer = pa.schema([f for f in _SENT if f.name != "part"])

    def merge(table: pa.Table) -> pa.Table:
        key, sub, doc, more, sizes = _unpacked(table)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((doc, sub, key))
        key, sub, doc, more, owner = key[order], sub[order], doc[order], more[order], owner[order]
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new = new_key | np.concatenate([[True], sub[1:] != sub[:-1]])
        entry, of_key = np.cumsum(new) - 1, np.cumsum(new_key) - 1
        first = doc[new][entry]
        several = (np.bincount(of_key, weights=new) > 1)[of_key]
        repeated = ((np.bincount(entry) > 1) | (np.bincount(entry, weights=more) > 0))[entry]
        told = repeated | several
        width = f"i{len(table['sub'][0].as_py()) // sizes[0]}"
        order = np.flatnonzero(told)[np.lexsort((first[told], owner[told]))]
        cuts = np.searchsorted(owner[order], np.arange(len(sizes) + 1))
        rows = [(block, *_packed(key[o], sub[o].astype(width), first[o], several[o])) for block, o in zip(
            table["block"].to_pylist(), (order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True) if len(o)]
        return pa.Table.from_batches([_batch(rows, answer)])

    return sent.groupBy("part").applyInArrow(merge, _ENTRIES)


class _Answers:
    """What a block was told, for looking up."""

    def __init__(self, table: pa.Table):
        key, sub, doc, more, _ = _unpacked(table)
        code = _joined(key, sub)
        order = np.argsort(code)
        self.code, self.doc, self.more = code[order], doc[order], more[order]

    def of(self, key: np.ndarray, sub: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first document, whether the key has several subs) of each entry; the last document and false if untold."""
        if not len(self.code):
            return np.full(len(key), _LAST), np.zeros(len(key), dtype=bool)
        code = _joined(key, sub)
        at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
        told = self.code[at] == code
        return np.where(told, self.doc[at], _LAST), told & self.more[at]


def _contested(phrases: Phrases, doc: int, answers: _Answers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that must be compared themselves: start, key and sub of each."""
    first, several = answers.of(phrases.key, phrases.sub)
    open_ = np.flatnonzero(several & (first >= doc))
    sizes = phrases.last[open_] - phrases.first[open_] + 1
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.repeat(phrases.first[open_], sizes) + within
    key = phrases.hashes.of(starts, starts + phrases.length).view(np.int64)
    return starts, key, np.repeat(phrases.key[open_], sizes).astype(np.int32)


def without_repeats(docs: DataFrame, length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller doc_id.

    Strings are judged on the input, not on what is left, and do not cross documents.  Returns doc_id, n_bytes,
    n_removed, n_spans (removed stretches) and kept (what is left, as bytes; a cut may fall within a character).
    A null text counts as empty.  Rows without doc_id come after all others; equal ids remove nothing from each other.
    """
    spark = docs.sparkSession
    blocks = stored(text_blocks(docs))
    parts = 1 + (blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0) // _PART_BYTES
    sent_schema = f"part long, {_ENTRIES}"

    def parse(batches):
        for batch in batches:
            for row in batch.to_pylist():
                entries = []
                for doc, text in _documents(row):
                    phrases = Phrases(text, length, trigger)
                    entries.append((phrases.key, phrases.sub, _LAST if doc is None else doc))
                yield _batch(list(_sent(row["block"], entries, parts)), _SENT)

    phrase_answers = stored(_met_elsewhere(blocks.mapInArrow(parse, sent_schema)))

    def compare(own: pa.Table, told: pa.Table) -> pa.Table:
        answers, rows = _Answers(told), []
        for row in own.to_pylist():
            entries = []
            for doc, text in _documents(row):
                doc = _LAST if doc is None else doc
                _, key, sub = _contested(Phrases(text, length, trigger), doc, answers)
                entries.append((key, sub, doc))
            rows += _sent(row["block"], entries, parts)
        return pa.Table.from_batches([_batch(rows, _SENT)])

    by_block = blocks.groupBy("block")
    windows = by_block.cogroup(phrase_answers.groupBy("block")).applyInArrow(compare, sent_schema)
    window_answers = _met_elsewhere(windows)
    told = phrase_answers.withColumn("windows", F.lit(False)).union(window_answers.withColumn("windows", F.lit(True)))

    result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept", pa.binary())])

    def remove(own: pa.Table, told: pa.Table) -> pa.Table:
        of_windows = told["windows"].to_numpy()
        of_phrase, of_window = (_Answers(told.filter(pa.array(flags))) for flags in (~of_windows, of_windows))
        rows = []
        for row in own.to_pylist():
            for doc_id, text in _documents(row):
                doc = _LAST if doc_id is None else doc_id
                phrases = Phrases(text, length, trigger)
                whole = of_phrase.of(phrases.key, phrases.sub)[0] < doc
                starts, key, sub = _contested(phrases, doc, of_phrase)
                single = starts[of_window.of(key, sub)[0] < doc]
                cover = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(cover, np.concatenate([phrases.first[whole], single]), 1)
                np.add.at(cover, np.concatenate([phrases.last[whole], single]) + length, -1)
                removed = np.cumsum(cover)[:-1] > 0
                spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].any())
                kept = np.frombuffer(text, dtype=np.uint8)[~removed].tobytes() if spans else text
                rows.append((doc_id, len(text), int(removed.sum()), spans, kept))
        return pa.Table.from_batches([_batch(rows, result)])

    return by_block.cogroup(told.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 50 bytes that repeat across the documents of ``folder``; what is left is given by its digest."""
    kept = without_repeats(corpus_table(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
