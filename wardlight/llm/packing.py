"""Packing tokenized documents into training sequences of fixed length.

A document's ids are its tokens and one closing id 0.  Full stretches of ``sequence_length`` ids are
sequences of their own; what is left of each document is packed with others by the histogram of lengths:
from the longest length to the shortest, all pieces of a length go to the packs with most room, and only the
number of packs that share a pattern of lengths is kept.  The histogram has at most ``sequence_length``
entries, so this step does not depend on the number of documents.  Afterwards each piece finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import insort
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.llm.corpus import corpus_table, stored

SEQUENCE_LENGTH = 1024
_RANK_BITS = 44  # ranks within a length stay below 2**44
_RANKED_AT_ONCE = 1_000_000

# How byte-level BPE files cut a text into pieces before they join bytes to tokens.
_PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _bytes_by_letter() -> dict[str, int]:
    """The letters that stand for bytes in byte-level BPE files: visible ones for themselves, the others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of texts as little-endian 32-bit bytes.

    Equal to those of the ``tokenizers`` library for files whose ids follow the order of merges, in a third of its time.
    Special tokens in a text are read as plain text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        special, letters = {token["content"] for token in known["added_tokens"]}, _bytes_by_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in known["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()


@cache
def _encoder(path: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize and cut: (doc_id, start, length, ids_crc32, doc_tokens), one row per piece."""
    def run(batches):
        encoder = _encoder(tokenizer)
        for batch in batches:
            doc_ids, rows = batch.column(0).to_pylist(), []
            for doc_id, text in zip(doc_ids, batch.column(1).to_pylist(), strict=True):
                ids = encoder.ids(text or "") + bytes(4)
                total = len(ids) // 4
                for start in range(0, total, sequence_length):
                    piece = ids[4 * start:4 * (start + sequence_length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def pack_histogram(histogram: dict[int, int], sequence_length: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths, number of sequences) that use up ``histogram`` (length -> pieces).

    Lengths are placed longest first, each into the packs filled least.  Where none has room, as many new packs
    open as the pieces left over need.
    """
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {sequence_length: []}
    order = [sequence_length]  # the rooms that have packs, ascending
    full: list[tuple[tuple[int, ...], int]] = []

    def put(lengths: tuple[int, ...], count: int) -> None:
        room = sequence_length - sum(lengths)
        if room == 0:
            full.append((lengths, count))
            return
        if not rooms.get(room):
            rooms[room] = []
            if room not in order:
                insort(order, room)
        rooms[room].append((lengths, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while order and not rooms[order[-1]]:
                order.pop()
            if order and order[-1] >= length:
                lengths, count = rooms[order[-1]].pop()
            else:
                lengths, count = (), -(-left // (sequence_length // length))
            used = min(left, count)
            if lengths and count > used:
                put(lengths, count - used)
            put((*lengths, length), used)
            left -= used
    return full + [pattern for packs in rooms.values() for pattern in packs]


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0.  A length may hold most pieces, so parts of it are numbered apart."""
    parts = 1 + pieces.count() // _RANKED_AT_ONCE
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    return (dealt.withColumn("within", within - 1).join(offsets, ["length", "part"])
            .withColumn("rank", F.col("earlier") + F.col("within")).drop("part", "within", "earlier"))


def pack_documents(docs: DataFrame, tokenizer: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place all token ids of ``docs`` in sequences; one row per piece.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset.  Pieces fill a sequence from
    offset 0 without gaps.  A null or empty text is the closing id alone; repeated rows are packed each; an
    empty table gives an empty table.

    tokenizer: path of a byte-level BPE file in the format of the ``tokenizers`` library, readable on every worker.
    """
    pieces = stored(token_pieces(docs, tokenizer, sequence_length))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    slots, sequences = [], 0  # (length, first rank, first sequence, offset)
    taken = dict.fromkeys(histogram, 0)
    for lengths, count in pack_histogram(histogram, sequence_length):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequences, offset))
            taken[length] += count
            offset += length
        sequences += count
    slots.sort()
    lengths, firsts, firsts_of, offsets = np.array(slots, dtype=np.int64).reshape(-1, 4).T
    starts = (lengths << _RANK_BITS) + firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = np.searchsorted(starts, (length.to_numpy() << _RANK_BITS) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": firsts_of[slot] + rank.to_numpy() - firsts[slot], "offset": offsets[slot]})

    return _ranked(pieces).withColumn("place", place("length", "rank")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents of ``folder`` into sequences of at most 1,024 ids."""
    return pack_documents(corpus_table(spark, folder), tokenizer_file())
