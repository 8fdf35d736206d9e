"""Near-duplicates by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its word shingles.
Fingerprints that differ in at most ``max_distance`` bits are linked, and linked documents form a group.

Candidate search splits the 64 bits into ``BLOCKS`` blocks.  Up to ``max_distance`` differing bits
touch at most that many blocks, so a close pair agrees on all the remaining ones: joining on every choice
of that many blocks finds each close pair.  With seven blocks and four bits a key has 27 bits or more,
which keeps chance meetings rare for some hundred million distinct fingerprints; take more blocks beyond.

Fingerprints are not sent out once for each key.  Keys that have some blocks in common form a route, and fingerprints
with equal bits in these blocks meet in one task, which finds all equal keys of the route: 9 rows for 35 keys.

Equal fingerprints are one node.  A key shared by many different fingerprints is not compared pair by
pair: two fingerprints lie within ``d`` bits exactly if some value lies within d/2 of both (rounded down
for one, up for the other), so members are linked through those values, a fixed number for each member.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.llm.components import connected_components
from wardlight.llm.corpus import corpus_table, folded_words, stored

BITS = 64
BLOCKS = 7
MAX_PAIRED = 256  # members of a key that are compared pair by pair
KEYS_PER_TASK = 1 << 18  # keys that a task sorts to find equal ones
_SLICE = 1 << 16  # shingles whose bits are counted at once


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 without words."""
    words = folded_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i:i + _SLICE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint): one row per row of ``docs``; the fingerprint is a signed 64-bit integer."""
    def run(batches):
        for batch in batches:
            prints = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def _key_masks(max_distance: int, blocks: int) -> list[tuple[int, int]]:
    """(key, route) masks of all choices of ``blocks - max_distance`` blocks.

    Blocks are numbered, and a choice has at least half of its numbers even or odd.  Its route is made of these alone,
    so there are far fewer routes than keys.
    """
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    block = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:], strict=False)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_distance):
        alike = max([i for i in chosen if i % 2 == 0], [i for i in chosen if i % 2], key=len)
        masks.append((sum(block[i] for i in chosen), sum(block[i] for i in alike[:(len(chosen) + 1) // 2])))
    return masks


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _midpoint_flips(masks: list[int], max_distance: int) -> list[tuple[int, int, int]]:
    """(key number, bits to flip, how many) for all changes outside a key of up to half the distance."""
    rows = []
    for number, mask in enumerate(masks):
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        for size in range((max_distance + 1) // 2 + 1):
            rows += [(number, _signed(sum(bits)), size) for bits in combinations(free, size)]
    return rows


def _shared_keys(nodes: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """(node, fingerprint, number, key, members) for each key that a node has in common with others."""
    signed = [(_signed(route), number, _signed(key)) for number, (key, route) in enumerate(masks)]
    keys = nodes.sparkSession.createDataFrame(signed, "route long, number int, mask long")
    routes = F.explode(F.array(*(F.lit(route) for route in sorted({route for route, *_ in signed}))))
    tasks = nodes.count() * len(masks) // KEYS_PER_TASK + 1
    met = (nodes.select("node", "fingerprint", routes.alias("route"))
           .withColumn("place", F.col("fingerprint").bitwiseAND(F.col("route"))).repartition(tasks, "route", "place"))
    # Number and key would do, but with route and place Spark sees that equal keys are in one task already.
    equal = Window.partitionBy("key", "number", "place", "route")
    return (met.join(F.broadcast(keys), "route").withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
            .withColumn("members", F.count("*").over(equal)).filter("members > 1")
            .select("node", "fingerprint", "number", "key", "members"))


def close_fingerprints(nodes: DataFrame, max_distance: int = 4, blocks: int = BLOCKS,
                       max_paired: int = MAX_PAIRED) -> DataFrame:
    """Edges (a, b) between node ids whose ``fingerprint`` differs in at most ``max_distance`` bits.

    ``nodes`` has the columns ``node`` and ``fingerprint``, each fingerprint once.  The edges connect exactly
    the nodes that all close pairs would connect; within a crowded key not every close pair has an edge of its own.
    """
    if not 0 <= max_distance < blocks:
        raise ValueError("max_distance must be smaller than the number of blocks")
    masks = _key_masks(max_distance, blocks)
    members = stored(_shared_keys(nodes, masks))

    few = members.filter(F.col("members") <= max_paired)
    left, right = few.alias("l"), few.alias("r")
    apart = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")))
    paired = left.join(right, (F.col("l.number") == F.col("r.number")) & (F.col("l.key") == F.col("r.key"))
                       & (F.col("l.node") < F.col("r.node")) & (apart <= max_distance)).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b"))

    many = members.filter(F.col("members") > max_paired)
    if many.isEmpty():
        return paired.distinct()
    flips = nodes.sparkSession.createDataFrame(_midpoint_flips([key for key, _ in masks], max_distance),
                                               "number int, flip long, size int")
    around = many.join(F.broadcast(flips), "number").select(
        "number", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"), "node", "size")
    hub = F.min(F.when(F.col("size") <= max_distance // 2, F.col("node"))).over(Window.partitionBy("middle", "number"))
    linked = around.withColumn("hub", hub).filter("node <> hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    return paired.union(linked).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's fingerprint and the smallest doc_id of its group.

    A document without a close one is its own group.  Null and empty texts have fingerprint 0 and are linked
    like any other.  Repeated rows give repeated rows.  A row without doc_id takes its group's id, which is
    null if no member has an id.  An empty table gives an empty table.
    """
    prints = stored(fingerprints(docs, shingle_words))
    nodes = stored(prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(close_fingerprints(nodes, max_distance))
    of_print = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of ``folder`` by four-word SimHash fingerprints at most four bits apart."""
    groups = near_duplicate_groups(corpus_table(spark, folder))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    Rows without doc_id stay; rows that repeat a doc_id stay or go together.
    """
    leavers = near_duplicate_groups(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(leavers, "doc_id", "left_anti").select(docs.columns)
