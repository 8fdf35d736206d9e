"""Note topic model: fit, describe and apply.

The vocabulary (``CountVectorizer``) and the latent Dirichlet allocation model are
fitted together as one ``PipelineModel`` and stored together, so scoring always
counts terms against the trained vocabulary instead of building a new one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOPICS = 10
PASSES = 20
TOPIC_SEED = 18
TOP_TERMS = 10
TOPIC_COUNTS = [5, 10, 15, 20]


def fit_topic_model(token_docs: DataFrame, k: int = TOPICS, passes: int = PASSES, seed: int = TOPIC_SEED) -> PipelineModel:
    """Fit vocabulary and topics on documents' ``tokens``; every pass reads every document.

    The vocabulary holds every distinct token, by falling count, then alphabet, and documents are dealt out and
    sorted by their admission, so the same corpus gives the same topics however it was partitioned.
    """
    docs = token_docs.filter(F.size("tokens") > 0)
    counts = docs.select(F.explode("tokens").alias("t")).groupBy("t").count().orderBy(F.desc("count"), "t")
    counter = CountVectorizerModel.from_vocabulary([r["t"] for r in counts.collect()] or [""], inputCol="tokens", outputCol="bow")
    ordered = docs.repartition("hadm_id").sortWithinPartitions("hadm_id", "subject_id", F.to_json("tokens"))
    lda = LDA(k=k, optimizer="em", featuresCol="bow", topicDistributionCol="topic_mix", seed=seed, maxIter=passes)
    topics = lda.fit(counter.transform(ordered)).toLocal().setFeaturesCol("bow").setTopicDistributionCol("topic_mix")
    return PipelineModel([counter, topics])


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Store a fitted model; refuses an existing path unless ``overwrite`` is asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def topic_terms(model: PipelineModel, top: int = TOP_TERMS) -> DataFrame:
    """Leading terms per topic: (topic, rank, term, weight), weights not rising with rank."""
    vocab = model.stages[0].vocabulary
    lda_model = model.stages[1]
    described = lda_model.describeTopics(top).collect()  # k rows of at most ``top`` terms each
    rows = []
    for r in described:
        for rank, (idx, w) in enumerate(zip(r["termIndices"], r["termWeights"]), start=1):
            rows.append((int(r["topic"]), rank, vocab[idx], float(w)))
    return SparkSession.getActiveSession().createDataFrame(rows, "topic int, rank int, term string, weight double")


def dominant_topics(model: PipelineModel, token_docs: DataFrame, keys: list[str]) -> DataFrame:
    """``top1``/``top2`` = indices of the two largest topic weights; -1/-1 with no known term."""
    scored = model.transform(token_docs.withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>"))))
    mix = vector_to_array("topic_mix")
    ranked = F.array_sort(F.transform(mix, lambda w, i: F.struct((-w).alias("nw"), i.alias("idx"))))
    # The topic mixture of a document with no known term is the zero vector.
    has_terms = F.aggregate(mix, F.lit(0.0), lambda acc, w: acc + w) > 0
    return scored.select(*keys,
                         F.when(has_terms, ranked[0]["idx"]).otherwise(-1).cast("int").alias("top1"),
                         F.when(has_terms, ranked[1]["idx"]).otherwise(-1).cast("int").alias("top2"))


def _exact_order_mean(values: str) -> Column:
    """Aggregate: mean of the non-null values, added in rising order, so that it never depends on the order of rows."""
    ordered = F.array_sort(F.collect_list(values))
    return F.when(F.size(ordered) > 0, F.aggregate(ordered, F.lit(0.0), lambda total, v: total + v) / F.size(ordered))


def topic_coherence(terms: DataFrame, token_docs: DataFrame) -> DataFrame:
    """How well the leading terms of each topic belong together in the documents.

    ``terms`` has (topics, topic, rank, term) for models of several sizes: a few terms for each topic, all of them found
    in ``token_docs``.  A pair of terms, the more probable first, counts ln((documents with both + 1) / documents with
    the first); a topic's coherence is the mean over its pairs, null with fewer than two terms.  ``best`` marks the
    model with the highest mean coherence, ties to fewer topics.
    """
    topic, document = ["topics", "topic"], ["subject_id", "hadm_id"]
    words = token_docs.select(*document, F.explode(F.array_distinct("tokens")).alias("term"))
    found = words.join(F.broadcast(terms), "term").groupBy(*document, *topic).agg(F.collect_list("rank").alias("ranks"))
    # A term is also paired with itself, which counts the documents that contain it.
    pairs = found.select(*topic, F.explode("ranks").alias("a"), "ranks").select(
        *topic, "a", F.explode(F.filter("ranks", lambda b: b >= F.col("a"))).alias("b"))
    together = pairs.groupBy(*topic, "a", "b").agg(F.count(F.lit(1)).alias("both"))
    alone = together.filter("a = b").select(*topic, "a", F.col("both").alias("first"))
    wanted = terms.select(*topic, F.col("rank").alias("a")).join(terms.select(*topic, F.col("rank").alias("b")), topic).filter("a < b")
    links = wanted.join(together, [*topic, "a", "b"], "left").join(alone, [*topic, "a"]).withColumn(
        "link", F.log((F.coalesce("both", F.lit(0)) + 1) / F.col("first")))
    listed = terms.groupBy(*topic).agg(F.array_sort(F.collect_list(F.struct("rank", "term")))["term"].alias("terms"))
    each = listed.join(links.groupBy(*topic).agg(_exact_order_mean("link").alias("coherence")), topic, "left")
    sizes = each.groupBy("topics").agg(_exact_order_mean("coherence").alias("mean_coherence"))
    order = Window.orderBy(F.desc_nulls_last("mean_coherence"), "topics")  # one row for each size
    return each.join(sizes.withColumn("best", F.row_number().over(order) == 1), "topics").select(
        *topic, "terms", "coherence", "mean_coherence", "best")
