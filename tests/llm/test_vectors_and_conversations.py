"""Vector search, whitening and conversation repair against brute-force versions.

All vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlight.llm import conversations, edit_lattice, search, whitening
from wardlight.llm.spectrum import Spectrum
from wardlight.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, rank int"  # the last two only clash with names used inside


@pytest.fixture(scope="module")
def embeddings(spark):
    """Vectors of many lengths, close groups, copies, and unusable ones."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(700, 12)) * rng.choice([0.01, 0.3, 1, 4], size=(700, 1))
    vectors[100:160] = vectors[100] * (1 + rng.normal(size=(60, 12)) * 1e-3)
    vectors[200:230] = vectors[200]
    vectors[300] = 0
    rows = [(i, [float(x) for x in v], "text", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, None, None), (901, [1.0, None], None, None), (902, [float("nan")] * 12, None, None),
           (903, [float("inf")] * 12, None, None)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(5)


def usable(table):
    rows = sorted((r["vec_id"], r["vector"]) for r in table.collect())
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


def test_search_equals_all_products(embeddings):
    vectors = whole_vectors(embeddings)
    found = search.top_products(vectors, vectors.filter("vec_id % 5 = 0"))
    ids, rows = usable(vectors)
    expected = set()
    for query in np.flatnonzero(ids % 5 == 0):
        scores = rows @ rows[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:10]
        expected |= {(int(ids[query]), n, int(ids[i]), int(scores[i])) for n, i in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert len(ids) == 700


def test_search_of_large_numbers_few_vectors_and_none(spark):
    schema = "vec_id long, vector array<long>"
    table = spark.createDataFrame([(0, [2 ** 30, 1]), (1, [2 ** 30 - 1]), (2, [2 ** 30, 5]), (3, [2 ** 40]), (None, [1])], schema)
    found = search.top_products(table, table.filter("vec_id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 2 ** 60 + 5), (0, 2, 1, 2 ** 60 - 2 ** 30)]
    assert search.top_products(table, table.limit(0)).isEmpty()
    assert search.top_products(table.limit(0), table.limit(0)).isEmpty()


def test_spectrum_equals_eigendecomposition():
    rng = np.random.default_rng(3)
    tables = [rng.integers(-900, 900, size=(80, 9)) + 10 ** 5, np.ones((20, 9), dtype=int),
              np.repeat(rng.integers(0, 9, size=(2, 9)), 30, axis=0), rng.integers(0, 50, size=(1, 9))]
    total = Spectrum.empty(9)
    for rows in tables:
        part = Spectrum.empty(9)
        for row in rows:
            part.add(row)
        total.merge(part)
    rows = np.vstack(tables)
    centred = rows - rows.mean(axis=0)
    rebuilt = total.basis @ np.diag(total.values) @ total.basis.T
    scatter = centred.T @ centred
    assert np.abs(rebuilt - scatter).max() < 1e-9 * np.abs(scatter).max()
    assert np.allclose(total.basis.T @ total.basis, np.eye(9), atol=1e-12)
    assert (total.sums == rows.sum(axis=0)).all() and total.count == len(rows)


def test_whitened_components(embeddings):
    vectors = whole_vectors(embeddings, 1000)
    result = whitening.whiten(vectors, 3, filler=1000).toPandas().sort_values(["component", "vec_id"])
    _, rows = usable(vectors)
    n, centred = len(rows), rows - rows.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert (result["n"] == n).all() and result["identity_error"].max() < 1e-9
    for component in (1, 2, 3):
        mine = result[result["component"] == component]
        expected = centred @ axes[:, -component] / np.sqrt(variances[-component])
        assert min(np.abs(mine["whitened"] - expected).max(), np.abs(mine["whitened"] + expected).max()) < 1e-7
        assert np.allclose(mine["explained"], variances[-component] / variances.sum())
        assert (mine["deviation"] == ((n * rows - rows.sum(axis=0)) ** 2).sum(axis=1)).all()


def test_whitening_of_equal_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    rows = whitening.whiten(whole_vectors(table)).collect()
    assert len(rows) == 4 and all(r["whitened"] is None and r["explained"] is None and r["deviation"] == 0 for r in rows)
    assert whitening.whiten(whole_vectors(table.limit(0))).isEmpty()


def cheapest_by_rows(codes, entry=edit_lattice.START, exits=edit_lattice.FINAL):
    """The same result row by row, with all letters of the best way to every state."""
    def inserted(best):
        for _ in range(4):
            for state, (cost, letters) in list(best.items()):
                way, to = (cost + 5, letters + "I"), edit_lattice.needed(state)
                best[to] = min(way, best.get(to, way))
        return best

    best = inserted({entry: (0, "")})
    for code in codes:
        following = {}
        for state, (cost, letters) in best.items():
            ways = [(2, "D", state)]
            if code != "x":
                extra = 5 if code in "SUA+" else 0
                ways.append((1 + extra, "R", edit_lattice.needed(state)))
                role = code.lower()
                if role == "s" and state == 0 or role == "u" and state != 2 or role == "a" and state == 2:
                    ways.append((extra, "K", {"s": 1, "u": 2, "a": 3}[role]))
            for more, letter, to in ways:
                way = (cost + more, letters + letter)
                following[to] = min(way, following.get(to, way))
        best = inserted(following)
    return min((best[s] for s in exits if s in best), default=None)


def test_cheapest_edits_and_joined_stretches():
    rng = random.Random(2)
    for number in range(1500):
        codes = "".join(rng.choice("suauauaSUA-+x") for _ in range(rng.randrange(12)))
        assert edit_lattice.cheapest_edits(codes) == cheapest_by_rows(codes)
        entry, leave = rng.randrange(4), rng.randrange(4)
        assert edit_lattice.cheapest_edits(codes, entry, (leave,)) == cheapest_by_rows(codes, entry, (leave,))
        if number % 10 == 0:
            cuts = [0, *sorted(rng.randrange(len(codes) + 1) for _ in range(3)), len(codes)]
            table = edit_lattice.joined_tables([edit_lattice.edit_table(codes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])
            assert min(table[0, s] for s in edit_lattice.FINAL if (0, s) in table) == cheapest_by_rows(codes)


TURNS = "conv_id long, turn long, role string, text string, part int, message string"


def turns_of(conv_id, rows, first=0):
    return [(conv_id, turn, role, text, 1, "extra") for turn, (role, text) in enumerate(rows, first)]


def test_repair_of_small_conversations(spark):
    rows = turns_of(1, [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")])
    rows += turns_of(2, [("user", "One."), ("user", "Two."), ("assistant", "  \n"), ("assistant", "cut off")])
    rows += [(3, None, None, None, 1, ""), (3, 7, "assistant", "Left.", 1, ""), (3, 9, "user", "Right.", 1, "")]
    rows += turns_of(4, [("user", "Same."), ("assistant", "Yes."), ("user", "Same."), ("assistant", "No.")])
    rows += [(None, 1, "user", "Nobody's.", 1, "")]
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "conv_id long")
    report = {r["conv_id"]: r.asDict() for r in conversations.repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}

    def expected(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired):
        return dict(conv_id=conv_id, gaps=gaps, blank=blank, duplicate=duplicate, truncated=truncated, illegal=illegal, cost=cost,
                    audit=audit, repaired_sha256=hashlib.sha256(repaired.encode()).hexdigest())

    assert report == {
        1: expected(1, 0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello?\nassistant:Hi!"),
        2: expected(2, 0, 1, 0, 1, 2, 5, "KRDD", "user:One.\nassistant:Two."),
        3: expected(3, 1, 1, 0, 0, 1, 4, "DRR", "user:Left.\nassistant:Right."),
        4: expected(4, 0, 0, 1, 0, 0, 4, report[4]["audit"], repaired_four(report[4]["audit"])),
        5: expected(5, 0, 0, 0, 0, 0, 0, "", ""),
    }
    assert (report[4]["cost"], report[4]["audit"]) == cheapest_by_rows("uaxa")


def repaired_four(audit):
    """Conversation 4 after edits that only keep, delete or change the role of rows."""
    texts, out = ["Same.", "Yes.", "Same.", "No."], []
    for edit, text in zip(audit, texts, strict=True):
        if edit != "D":
            out.append(f"{('user', 'assistant')[len(out) % 2]}:{text}")
    return "\n".join(out)


def test_a_long_conversation_is_repaired_in_stretches(spark):
    rng = random.Random(4)
    roles = [rng.choice(["user", "assistant", "system"]) if rng.random() < 0.2 else ("user", "assistant")[i % 2] for i in range(4500)]
    rows = turns_of(8, [(role, f"{i}" + rng.choice([".", "!", "?", ""])) for i, role in enumerate(roles)])
    others = [row for i in range(20) for row in turns_of(100 + i, [("user", "Why?"), ("assistant", "So.")])]
    table = spark.createDataFrame(rows + others, TURNS).repartition(7)
    report = {r["conv_id"]: r for r in conversations.cheapest_repairs(table).collect()}
    codes = "".join(edit_lattice.row_code(role[0], text[-1].isdigit()) for _, _, role, text, *_ in rows)
    assert (report[8]["cost"], report[8]["audit"]) == cheapest_by_rows(codes)
    assert report[8]["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    assert report[8]["gaps"] == 0 and len(report) == 21
    turns = conversations.repaired_turns(table, conversations.cheapest_repairs(table)).filter("conv_id = 8").orderBy("position")
    roles = [r["role"][0] for r in turns.collect()]
    assert "".join(roles).removeprefix("s") == "ua" * (len(roles) // 2)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversations.repair_report(none, none).isEmpty()
    assert conversations.repaired_turns(none, conversations.cheapest_repairs(none)).agg(F.count("*")).first()[0] == 0
