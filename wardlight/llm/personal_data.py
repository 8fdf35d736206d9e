"""Personal data: fixed formats, and identifiers found by the words around them.

Emails, IP addresses, card numbers and phone numbers of the usual formats are found by pattern.  They then
serve as seeds: the words before them, together with the rough shape of what follows, are contexts; each
context is scored by the identifiers it introduces, each identifier by its contexts, in turns.  A context that
many different seeds of one kind support, and little else, marks further strings in the same position as
identifiers of that kind, though their own format is unusual (a phone number without country code, say).
What is found so serves as seeds in turn, until no further context comes to light.
"""

from __future__ import annotations

import hashlib
import re
import string

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.llm.corpus import corpus_table, stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind and possessive repeats change no match; they keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
# Groups of digits, joined by single spaces, brackets, dots or hyphens.
_GROUPS = re.compile(r"(?<![\w.,:/@+-])\(?[0-9]++(?:\)?[ .-]?\(?[0-9]++)+(?![\w@/])")

_CONTEXT_WORDS = 2
_CONTEXT_REACH = 60  # characters before a string in which its context words are looked for
_EDGE = string.punctuation + "“”‘’«»"


def luhn(digits: str) -> bool:
    """True if ``digits`` passes the checksum of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    spans, last = [], 0
    at = text.find("@")
    while at >= 0:
        # The part before an @ holds no other one, so it reaches back to the last @ or match at most.
        before = text[last:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        last = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            spans.append((start, domain.end()))
            last = domain.end()
        at = text.find("@", last)
    return spans


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of personal data in the usual formats, by kind, then place."""
    if not _HINT.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) 
              if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _shape(value: str) -> str:
    """Rough shape: whether it has an @, letters or dots, and how many digits."""
    digits = sum(c.isdigit() for c in value)
    return f"{'@' * ('@' in value)}{'a' * any(map(str.isalpha, value))}{'.' * ('.' in value)}{digits.bit_length()}"


def _context(text: str, start: int) -> str:
    """The last words before ``start``, in lower case, without outer punctuation."""
    words = text[max(0, start - _CONTEXT_REACH):start].lower().split()
    return " ".join(w.strip(_EDGE) for w in words[-_CONTEXT_WORDS:])


def _apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``spans`` that overlap none of ``taken``; both in order."""
    free, at = [], 0
    for start, end in spans:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start < end and not (at < len(taken) and taken[at][0] < end):
            free.append((start, end))
    return free


def _mentions(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and other strings with digits, each with its context.

    Kind -1 marks strings that are no seeds, -2 words within a longer run of digit groups: they may be identifiers
    of their own, but don't count against their context.
    """
    found = [{"kind": kind, "start": start, "end": end} for kind, start, end in base]
    if _HINT.search(text):
        taken = sorted((start, end) for _, start, end in base)
        words = [(m.start() + len(m[0]) - len(m[0].lstrip(_EDGE)), m.end() - (len(m[0]) - len(m[0].rstrip(_EDGE))))
                 for m in _TOKEN.finditer(text)]
        words = _apart(words, taken)
        runs = _apart([m.span() for m in _GROUPS.finditer(text) if " " in m[0]], taken)
        single = set(_apart(words, runs))
        found += [{"kind": -1, "start": start, "end": end} for start, end in runs]
        found += [{"kind": -1 if (start, end) in single else -2, "start": start, "end": end} for start, end in words]
    for x in found:
        value = text[x["start"]:x["end"]]
        x["context"] = _context(text, x["start"])
        x["shape"] = _shape(value)
        x["value"] = hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).hexdigest()
    return found


def scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, base (spans of usual formats), base_sha256, mentions (for contexts)."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    mention = pa.struct([*span, ("context", pa.string()), ("shape", pa.string()), ("value", pa.string())])

    def run(batches):
        for batch in batches:
            base, digests, mentions = [], [], []
            for text in batch.column(1).to_pylist():
                spans = base_spans(text or "")
                base.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans])
                listed = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)
                digests.append(hashlib.sha256(listed.encode()).hexdigest())
                mentions.append(_mentions(text or "", spans))
            yield pa.record_batch([batch.column(0), pa.array(base, pa.list_(span)), pa.array(digests, pa.string()),
                                   pa.array(mentions, pa.list_(mention))], names=["doc_id", "base", "base_sha256", "mentions"])

    fields = "kind int, start long, end long"
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, base array<struct<{fields}>>, base_sha256 string, "
             f"mentions array<struct<{fields}, context string, shape string, value string>>")


def trusted_contexts(mentions: DataFrame, rounds: int = 3, least_seeds: int = 5, confidence: float = 0.9) -> DataFrame:
    """(context, wide, kind): contexts that introduce identifiers of one kind almost only.

    ``mentions`` has context, shape, value and kind (negative unless a seed; -2 has no say).  The graph of contexts and values is scored
    for each kind: a context gets the mean score of its values, a value without usual format the mean score of its
    contexts.  Each different value counts once for a context, so copies of a document add no weight.  A context
    needs ``least_seeds`` different seeds and a score of ``confidence``.
    """
    links = mentions.filter("context <> '' AND kind >= -1").select("context", "value", "kind").distinct()
    contexts = links.groupBy("context").agg(F.count("*").alias("values"))
    seeds = links.filter("kind >= 0").groupBy("context", "kind").agg(F.count("*").alias("seeds"))
    # Only contexts with enough seeds can be trusted, so only their part of the graph is scored.
    scored = stored(seeds.filter(F.col("seeds") >= least_seeds).join(contexts, "context")
                    .withColumn("score", F.col("seeds") / F.col("values")))
    unknown = stored(links.filter("kind < 0").select("context", "value")
                     .join(scored.select("context").distinct(), "context", "left_semi"))
    for _ in range(rounds):
        values = unknown.join(scored, "context").groupBy("value", "kind").agg(F.avg("score").alias("value_score"))
        gained = unknown.join(values, "value").groupBy("context", "kind").agg(F.sum("value_score").alias("gained"))
        scored = stored(scored.drop("gained").join(gained, ["context", "kind"], "left").withColumn(
            "score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("values")))
    # The score must not rest on the unknown values alone: seeds have to be the larger part.
    return scored.filter((F.col("score") >= confidence) & (F.col("seeds") * 2 > F.col("values"))).select("context", "kind")


def identifier_places(mentions: DataFrame) -> DataFrame:
    """(context, kind, shape): what identifiers look like in each trusted context.

    Values found in trusted contexts become seeds wherever they stand, and contexts are scored anew, until nothing is added.
    """
    links = stored(mentions.filter("context <> ''").select("context", "shape", "value", "kind").distinct())
    known, places, count = links, None, 0
    while True:
        contexts = trusted_contexts(known)
        if places is not None:
            contexts = contexts.union(places.select("context", "kind")).distinct()
        fitting = known.filter("kind >= 0").join(contexts, ["context", "kind"]).select("context", "kind", "shape")
        places = stored((fitting if places is None else fitting.union(places)).distinct())
        before, count = count, places.count()
        if count == before:
            return places
        found = (links.filter("kind < 0").drop("kind").join(places, ["context", "shape"])
                 .groupBy("value").agg(F.min("kind").alias("found")))
        known = stored(links.join(found, "value", "left").withColumn(
            "kind", F.when(F.col("kind") < 0, F.coalesce("found", "kind")).otherwise(F.col("kind"))).drop("found"))


def discovered_spans(scanned: DataFrame) -> DataFrame:
    """(doc_id, found): spans of identifiers that only their context gives away."""
    mentions = stored(scanned.select("doc_id", F.inline("mentions")))
    shapes = identifier_places(mentions)
    found = mentions.filter("kind < 0").drop("kind").join(shapes, ["context", "shape"])
    # One kind for a string: the first that fits.
    found = found.filter("doc_id IS NOT NULL").groupBy("doc_id", "start", "end").agg(F.min("kind").alias("kind"))
    # A word within a longer find is no find of its own.
    earlier = Window.partitionBy("doc_id").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("covered", F.max("end").over(earlier)).filter("covered IS NULL OR end > covered")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each document.

    Returns doc_id, base (array of kind, start, end: the usual formats), base_sha256 (of their list as text) and
    spans (base and discovered ones, by kind, then start).  ``kind`` is a position in ``KINDS``; places count code
    points, the end is exclusive.  Null and empty texts have no spans.  Rows that repeat a doc_id share their
    discovered spans; rows without doc_id have none.
    """
    scanned = stored(scan(docs))
    found = stored(discovered_spans(scanned))
    both = F.array_sort(F.concat("base", F.coalesce("found", F.slice("base", 1, 0))))
    return scanned.drop("mentions").join(found, "doc_id", "left").select("doc_id", "base", "base_sha256", both.alias("spans"))


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document of ``folder``: counts of the usual formats, and all spans as text."""
    found = personal_data(corpus_table(spark, folder))
    counts = [F.size(F.expr(f"filter(base, s -> s.kind = {i})")).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, "base_sha256", _listed("spans").alias("spans"))


def _redact(text: str | None, found: list | None) -> str | None:
    if text is None:
        return None
    spans = base_spans(text) + [(x["kind"], x["start"], x["end"]) for x in (() if found is None else found)]
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if end > at:  # overlapping spans are covered whole; the first names the kind
            parts += [text[at:start], f"<{KINDS[kind]}>"] if start >= at else []
            at = end
    return "".join(parts) + text[at:]


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in angle brackets, such as ``<email>``."""
    @F.pandas_udf("string")
    def hide(text: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_redact(t, x) for t, x in zip(text, found, strict=True)], dtype=object)

    found = stored(discovered_spans(stored(scan(docs))))
    own = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"))  # no other column can clash
    return own.join(found, "doc_id", "left").select(*(
        (hide("own.text", "found") if c == "text" else F.col("own").getField(c)).alias(c) for c in docs.columns))
