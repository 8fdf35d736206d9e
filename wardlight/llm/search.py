"""Exact search for the vectors with the largest inner products, by buckets of similar length.

All vectors are dealt to tasks by ranges of their length, longest first, and each task reads them as small buckets.
A query needs a score of at least its present bound, so within a bucket it needs a cosine of at least
``bound / (its length * the bucket's greatest length)``.  That local threshold decides what happens:

* above 1, no vector of the bucket can do, and the query skips it;
* close to 1, only vectors whose leading coordinates are close to the query's remain (coordinate pruning);
* otherwise only vectors that are too short drop out (length pruning).

What remains is verified by exact products of whole numbers.  First bounds come from a sixteenth of all vectors;
they only spare work, since any vector that reaches its query's bound is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.llm.corpus import corpus_table, stored
from wardlight.llm.vectors import matrix, whole_vectors, width

TOP = 10
QUERIES_AT_ONCE = 50_000  # queries that are sent to all tasks together
BUCKET_ROWS = 8_192
QUERY_ROWS = 256  # queries that meet a bucket together, which bounds the memory for scores
SEED_SHARE = 16  # one vector in so many gives the first bounds
COORDINATE_THRESHOLD = 0.9  # local cosine threshold from which coordinates prune better than lengths
FOCUS = 3  # coordinates that are compared

_NONE = -(1 << 62)  # a bound that every score reaches
_SLACK = 1e-9


@dataclass
class Queries:
    """A block of queries in order of id, each with the score that a result must reach."""

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors.astype(np.float64), axis=1)


class Bucket:
    """Vectors of similar length, longest first, with the type in which their products with ``queries`` are exact."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries):
        vectors = matrix(batch.column(1), queries.vectors.shape[1])
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.lengths = batch.column(0).to_numpy()[order], lengths[order]
        largest = self.lengths[0] * queries.lengths.max()
        exact = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
        self.vectors, self.type = vectors[order].astype(exact), exact
        # Where a query meets its own row.
        self.own_rows = np.flatnonzero(np.isin(self.ids, queries.ids))
        self.own_queries = np.searchsorted(queries.ids, self.ids[self.own_rows])

    def scores(self, queries: Queries, chosen: np.ndarray, reach: int) -> np.ndarray:
        """Scores of the ``chosen`` queries (ascending) with the first ``reach`` vectors; a query's own row has none."""
        scores = queries.vectors[chosen].astype(self.type) @ self.vectors[:reach].T
        if len(self.own_rows):
            at = np.minimum(np.searchsorted(chosen, self.own_queries), len(chosen) - 1)
            own = (chosen[at] == self.own_queries) & (self.own_rows < reach)
            scores[at[own], self.own_rows[own]] = _NONE
        return scores

    def near(self, query: np.ndarray, cosine: float) -> np.ndarray:
        """Rows whose leading coordinates allow a cosine of at least ``cosine`` with ``query``, which has length 1."""
        rows = np.arange(len(self.ids))
        for axis in np.argsort(-np.abs(query))[:FOCUS]:
            angle, spread = np.arccos(np.clip(query[axis], -1, 1)), np.arccos(min(cosine, 1.0))
            low, high = np.cos(min(np.pi, angle + spread)) - _SLACK, np.cos(max(0.0, angle - spread)) + _SLACK
            coordinate = self.vectors[rows, axis] / np.maximum(self.lengths[rows], _SLACK)
            rows = rows[(coordinate >= low) & (coordinate <= high)]
        return rows


def _first_bounds(block: Broadcast, top: int):
    """For mapInArrow: (query, bound), where ``top`` vectors of one batch reach the bound."""
    def run(batches):
        queries = block.value
        for batch in batches:
            if batch.num_rows <= top:
                continue
            bucket = Bucket(batch, queries)
            bounds = [np.partition(bucket.scores(queries, chosen, len(bucket.ids)), -top, axis=1)[:, -top].astype(np.int64)
                      for chosen in _blocks(len(queries.ids))]
            yield pa.record_batch([pa.array(np.arange(len(queries.ids))), pa.array(np.concatenate(bounds))],
                                  names=["query", "bound"])
    return run


def _blocks(queries: int) -> list[np.ndarray]:
    return [np.arange(start, min(start + QUERY_ROWS, queries)) for start in range(0, queries, QUERY_ROWS)]


def _candidates(bucket: Bucket, queries: Queries, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of all pairs that reach their query's bound."""
    spans = queries.lengths[block] * bucket.lengths[0]
    bounds = queries.bounds[block]
    cosines = np.divide(bounds, spans, out=np.where(bounds > 0, np.inf, 0.0), where=spans > 0)
    by_coordinate = block[(cosines >= COORDINATE_THRESHOLD) & (cosines <= 1 + _SLACK)]
    by_length = block[cosines < COORDINATE_THRESHOLD]
    found = []
    if len(by_length):
        shortest = np.divide(queries.bounds[by_length], queries.lengths[by_length],
                             out=np.zeros(len(by_length)), where=queries.lengths[by_length] > 0).min()
        reach = int(np.searchsorted(-bucket.lengths, -shortest * (1 - _SLACK) if shortest > 0 else 0.0, side="right"))
        scores = bucket.scores(queries, by_length, reach)
        query, row = np.nonzero(scores >= np.maximum(queries.bounds[by_length], _NONE + 1)[:, None].astype(bucket.type))
        score = scores[query, row].astype(np.int64)
        kept = score > _NONE
        found.append((by_length[query[kept]], row[kept], score[kept]))
    for query in by_coordinate:
        rows = bucket.near(queries.vectors[query] / queries.lengths[query], cosines[query - block[0]] - _SLACK)
        rows = rows[bucket.ids[rows] != queries.ids[query]]
        score = (bucket.vectors[rows] @ queries.vectors[query].astype(bucket.type)).astype(np.int64)
        kept = score >= queries.bounds[query]
        found.append((np.full(kept.sum(), query), rows[kept], score[kept]))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _best_of_buckets(block: Broadcast, top: int):
    """For mapInArrow: (query_id, vec_id, score), each query's best ``top`` vectors of each bucket."""
    def run(batches):
        sent = block.value
        queries = Queries(sent.ids, sent.vectors, sent.bounds.copy())
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, best = Bucket(batch, queries), []
            for chosen in _blocks(len(queries.ids)):
                query, row, score = _candidates(bucket, queries, chosen)
                order = np.lexsort((bucket.ids[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                last = rank == top - 1  # this bucket alone has enough vectors of that score
                queries.bounds[query[last]] = np.maximum(queries.bounds[query[last]], score[last])
                best.append((queries.ids[query[rank < top]], bucket.ids[row[rank < top]], score[rank < top]))
            yield pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*best, strict=True)],
                                  names=["query_id", "vec_id", "score"])
    return run


def _block_of_queries(queries: DataFrame, columns: int) -> Queries:
    table = queries.orderBy("vec_id").toArrow().combine_chunks()
    vectors = matrix(table.column("vector").combine_chunks(), columns)
    return Queries(table.column("vec_id").to_numpy(), vectors, np.full(len(vectors), _NONE))


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the largest inner products for each query, ties to the smaller id.

    Both tables have the columns vec_id (long) and vector (longs).  Returns query_id, rank (from 1), vec_id and
    score; fewer rows where there are fewer vectors.  A row with the query's own id is never its answer.  A shorter
    vector counts as ending in zeros.  Rows without id take no part, nor do vectors so long that a product may not
    fit a long (length of 2**31 and more).  Of query rows that repeat an id the least vector counts; repeated rows
    among the others are answers each.  No query or no vector gives an empty table.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    vectors, queries = (t.filter("vec_id is not null").select("vec_id", "vector", length.alias("length"))
                        .filter(F.col("length") < 2.0 ** 31) for t in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    count, columns = vectors.count(), max(width(vectors), width(queries))
    blocks = 1 + queries.count() // QUERIES_AT_ONCE
    found = []
    for number in range(blocks):
        block = _block_of_queries(queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number), columns)
        if not len(block.ids) or not count:
            continue
        seeds = (vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(SEED_SHARE)) == 0).select("vec_id", "vector")
                 .repartition(1 + count // SEED_SHARE // BUCKET_ROWS))
        sent = spark.sparkContext.broadcast(block)
        bounds = seeds.mapInArrow(_first_bounds(sent, top), "query long, bound long").groupBy("query").agg(
            F.max("bound").alias("bound")).toArrow()
        block.bounds[bounds.column("query").to_numpy()] = bounds.column("bound").to_numpy()
        sent.destroy()
        sent = spark.sparkContext.broadcast(block)
        dealt = vectors.repartitionByRange(1 + count // BUCKET_ROWS, F.desc("length"), "vec_id").select("vec_id", "vector")
        best = dealt.mapInArrow(_best_of_buckets(sent, top), "query_id long, vec_id long, score long")
        found.append(stored(best))
        sent.destroy()
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= top)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings of ``folder`` for every vector whose id is divisible by 100."""
    vectors = whole_vectors(corpus_table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.filter("vec_id % 100 = 0"))
