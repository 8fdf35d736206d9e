"""Corpus operators against brute-force versions, round trips and hand-made cases.

All texts here are made up for the tests, personal data and identifiers included.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from math import exp, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlight.llm import decontamination, fingerprints, language, licenses, likelihood, packing, personal_data, quality, repeats, simhash
from wardlight.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["river", "stone", "light", "under", "seven", "maple", "quiet", "north", "garden", "paper",
                                "window", "silver", "often", "carry", "bridge", "summer"]) + str(rng.randrange(9)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, exact and near copies, and odd rows: null, empty, one word, a repeated row, a long repeated word."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(20, 200)) for _ in range(40)]
    texts += texts[:4] + [t + " end" for t in texts[4:8]] + [texts[9] + "\n" + texts[10], None, "", "word", "  \n ", "same " * 3000]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[2], None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_are_exact(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1040)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    least = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert found == {x: least[x] for x in linked}


@pytest.mark.parametrize("max_distance", [3, 4])
@pytest.mark.parametrize("max_paired", [256, 2])
def test_close_fingerprints_connect_what_all_pairs_connect(spark, max_distance, max_paired):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for value in list(prints)[:12]:
        for _ in range(6):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4)))
            prints.add(value)
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, fingerprint long")
    close = [(i, j) for j, q in enumerate(prints) for i, p in enumerate(prints[:j]) if (p ^ q).bit_count() <= max_distance]
    edges = simhash.close_fingerprints(nodes, max_distance, max_paired=max_paired)
    want = connected_components(spark.createDataFrame(close, "a long, b long"))
    assert sorted(connected_components(edges).collect()) == sorted(want.collect())


def test_fingerprints_move_once_to_find_shared_keys(spark, monkeypatch):
    masks = simhash._key_masks(4, 7)
    assert len({key for key, _ in masks}) == 35 and len({route for _, route in masks}) == 9
    assert all(route & key == route for key, route in masks)
    plans = []
    monkeypatch.setattr(simhash, "KEYS_PER_TASK", 10)
    monkeypatch.setattr(simhash, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    nodes = spark.createDataFrame([(1, 0), (2, 7), (3, -1)], "node long, fingerprint long")
    assert [tuple(edge) for edge in simhash.close_fingerprints(nodes).collect()] == [(1, 2)]
    assert plans[0].count("Exchange hashpartitioning") == 1


def test_simhash_groups_and_their_removal(docs, empty):
    rows = by_id(simhash.near_duplicate_groups(docs))
    assert all(rows[40 + i]["component_id"] == i for i in range(4))
    assert all((rows[i]["fingerprint"], rows[i]["component_id"]) == (0, 49) for i in (49, 50, 52))
    kept = [r["doc_id"] for r in simhash.without_near_duplicates(docs).collect()]
    assert not {40, 41, 42, 43} & set(kept) and kept.count(0) == 2 and None in kept
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_packing_is_gapless_and_keeps_every_id(docs, empty):
    path = packing.tokenizer_file()
    pieces = packing.pack_documents(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), path, 128).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for doc_id, text in texts.items():
        if doc_id is not None:
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
            own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
            assert sum(p["length"] for p in own) == len(ids) == own[0]["doc_tokens"]
            assert all(zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in own)
    assert sum(p["length"] for p in pieces) > 0.95 * 128 * len(sequences)
    assert packing.pack_documents(empty, path).count() == 0


def test_edited_texts_and_likeness(docs, empty):
    rows = by_id(fingerprints.fingerprints(docs.filter("doc_id < 40").dropDuplicates(["doc_id"])))
    texts = [r["text"] for r in docs.filter("doc_id < 40").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    for i, text in enumerate(texts):
        edited = "".join(fingerprints.edited_text(text, texts[(i + 1) % 40]))
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = ({tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (text.split(), edited.split()))
        assert abs(rows[i]["near_edited"] - len(a & b) / len(a | b)) < 0.15
        assert rows[i]["near_next"] < 0.1
    assert fingerprints.fingerprints(empty).count() == 0
    assert fingerprints.fingerprints(docs).count() == docs.count()


def test_passages_are_found_despite_edits(spark, docs, empty):
    rng = random.Random(3)
    items = spark.createDataFrame([(i, sentence(rng, 40)) for i in range(20)] + [(90, None), (91, "")], "item_id long, text string")
    rows = []
    for item in items.filter("item_id < 20").collect():
        words = item["text"].split()
        for _ in range(3):
            words[rng.randrange(len(words))] = "changed"
        del words[rng.randrange(len(words))]
        rows.append((item["item_id"], f"{sentence(rng, 60)} {' '.join(words)} {sentence(rng, 60)}", None, None, None))
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(20)}
    assert all(r["edits"] <= 4 and abs(r["first_word"] - 60) <= 4 for r in found)
    assert decontamination.benchmark_passages(docs, items).count() == 0
    assert decontamination.without_benchmark_passages(docs, items).count() == docs.count()
    assert decontamination.benchmark_passages(empty, items).count() == 0


def test_shortened_passages_at_the_end_are_found():
    words = [f"w{i}" for i in range(37)]
    index = decontamination.ItemIndex([(1, " ".join(words))])
    for gone in range(37):
        short = words[:gone] + words[gone + 1:]
        for before in ([], ["other"] * 50):
            (item, first, end, edits), = index.search(" ".join(before + short))
            assert (item, edits) == (1, 1) and len(before) - 1 <= first < end <= len(before) + 36


def test_items_within_items_are_found():
    words = [f"w{i}" for i in range(60)]
    index = decontamination.ItemIndex([(1, " ".join(words)), (2, " ".join(words[40:])), (3, " ".join(["new", *words[1:]]))])
    assert index.search(" ".join(words)) == [(1, 0, 60, 0), (2, 40, 60, 0), (3, 0, 60, 1)]


def test_closest_passage_is_exact():
    rng = np.random.default_rng(4)
    for _ in range(30):
        pattern, text = rng.integers(0, 4, 6), rng.integers(0, 4, 12)

        def distance(a, b):
            row = list(range(len(b) + 1))
            for i, x in enumerate(a, 1):
                last, row[0] = row[0], i
                for j, y in enumerate(b, 1):
                    last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
            return row[-1]

        edits, start, end = decontamination.closest_passage(pattern, text)
        assert edits == distance(pattern, text[start:end])
        assert edits == min(distance(pattern, text[a:b]) for a in range(13) for b in range(a, 13))


def test_personal_data_formats_and_contexts(spark, docs, empty):
    text = "Ask a.b@mail.example.org, 10.0.0.255 or 10.0.0.256; card 4539 1488 0343 6467, not 4539148803436468. Ring +1 (555) 010-9999!"
    spans = [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.base_spans(text)]
    assert spans == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")]
    rows = [(i, f"{sentence(random.Random(i), 5)} call me at +1 555 0{i:02}{i:02} today", None, None, None) for i in range(30)]
    rows += [(99, "please call me at 555-0173-22 today", None, None, None), (98, "room 555-0173-22 is free", None, None, None)]
    made = spark.createDataFrame(rows, SCHEMA)
    found = by_id(personal_data.personal_data(made))
    assert not found[99]["base"] and not found[98]["spans"]
    clean = by_id(personal_data.redacted(made))
    assert clean[3]["text"].endswith("call me at <phone> today") and clean[98]["text"] == rows[-1][1]
    assert personal_data.redacted(docs).count() == docs.count()
    assert personal_data.personal_data(empty).count() == 0


def test_phone_numbers_of_several_groups_are_found(spark):
    # Made-up phone numbers.
    texts = [f"please call me at +1 555 0{i:02}{i:02} today" for i in range(60)]
    texts += [f"please call me at {number} today" for number in ("(017) 555-7713", "020 7946 0958", "555-0173-22")]
    made = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r["text"] for r in personal_data.redacted(made).collect()} == {"please call me at <phone> today"}
    assert [len(r["spans"]) for r in personal_data.personal_data(made).collect()] == [1] * len(texts)


def test_found_identifiers_lead_to_further_contexts(spark):
    # Made-up phone numbers: usual ones after "call me at", six unusual ones there and after "desk line is", one only there.
    texts = [f"please call me at +1 555 0{i:02}{i:02} today" for i in range(60)]
    texts += [f"please {words} 555-01{i}-22 today" for i in range(10, 16) for words in ("call me at", "the desk line is")]
    texts += ["please the desk line is 555-0199-22 today"]
    made = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    clean = by_id(personal_data.redacted(made))
    assert clean[len(texts) - 1]["text"] == "please the desk line is <phone> today"


def test_quality_rejects_garbled_text(spark, docs, empty):
    rng = random.Random(6)
    good = [(i, sentence(rng, 80), "en", None, None) for i in range(120)]
    bad = [(200 + i, "".join(rng.choice("#%&$XQZ~^") for _ in range(300)), "en", None, None) for i in range(5)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(80)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame([*good, *bad, (300, None, None, None, None)], SCHEMA)
    kept = {r["doc_id"] for r in quality.of_good_quality(table, labels).collect()}
    assert kept == set(range(120))
    assert quality.judged(empty, labels).count() == 0


def test_rare_languages_keep_their_own_fences(spark):
    rng = random.Random(7)
    common = [(i, sentence(rng, 40), "en", None, None) for i in range(400)]
    rare = [(1000 + i, "".join(chr(rng.randrange(0x400, 0x4FF)) for _ in range(200)), "xx", None, None) for i in range(24)]
    labels = spark.createDataFrame([(r[0], 1, 0) for r in common + rare], "doc_id long, quality int, toxic int")
    judged = quality.judged(spark.createDataFrame(common + rare, SCHEMA), labels).collect()
    unseen = [r for r in judged if r["lang"] == "xx" and r["perplexity"] > 10]
    assert len(unseen) == 24 and all(r["keep"] for r in unseen)  # no text is judged by a model that learned it


def test_ngram_probabilities_sum_to_one(spark):
    counts = [(int.from_bytes(bytes(g)), 1 + g[0] % 3) for g in [(a, b, c) for a in (97, 98, 99) for b in (97, 98) for c in (97, 99)]]
    every = [(int.from_bytes(bytes([97, 98, c])), 0) for c in range(256) if c not in (97, 99)]
    table = spark.createDataFrame([(g, 1, n) for g, n in counts + every], "gram long, n long, learned long")
    total = sum(exp(r["score"]) for r in quality.ngram_scores(table, 3).filter(f"shiftright(gram, 8) = {97 * 256 + 98}").collect())
    assert total == pytest.approx(1.0)


def test_lattice_sums_over_all_segmentations():
    lattice = likelihood.Lattice({b"ab": 4.0, b"a": 3.0, b"abc": 2.0, b"bc": 1.0}, 5)

    def ways(word):
        return 1.0 if not word else sum(exp(lattice.scores[word[:i]]) * ways(word[i:]) for i in range(1, len(word) + 1) if word[:i] in lattice.scores)

    for word in (b"abc", b"abcabx", b"zz"):
        assert lattice.log_probability(word) == pytest.approx(log(ways(word)) + lattice.ending)


def test_text_scores_match_plain_counts(docs, empty):
    from collections import Counter

    from pyspark.sql import functions as F
    scored = likelihood.text_scores(docs, F.col("doc_id") % 2 == 0, likelihood.vocabulary_file(), frequent=20).collect()
    rows = docs.collect()
    words = {i: [*(r["text"] or "").encode().lower().split(), b""] for i, r in enumerate(rows)}
    learned = Counter(w for i, r in enumerate(rows) if r["doc_id"] is not None and r["doc_id"] % 2 == 0 for w in words[i])
    total = sum(learned.values())
    base = sorted(sum(np.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in ws) for ws in words.values())
    assert sorted(r["base_score"] for r in scored) == pytest.approx(base)
    assert sorted(r["n_known"] for r in scored) == sorted(sum(w in learned for w in ws) for ws in words.values())
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in scored)
    assert likelihood.text_scores(empty, F.lit(True), likelihood.vocabulary_file()).count() == 0


def test_license_wordings():
    scanner = licenses.LicenseScanner(licenses.WORDINGS)
    text = "Some prose first.\nLicensed under the Apache License, Version 2.0.\nMore. Released under the MIT License. End."
    assert [(n[0], text[n[1]:n[2]]) for n in scanner.scan(text)] == [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0"), ("MIT", "Released under the MIT License")]
    assert scanner.scan("Licensed under the Apache License, Version 7.5") == []
    assert scanner.scan("A driving license is needed here.") == scanner.scan(None) == scanner.scan("") == []


def test_licenses_of_nearly_the_same_wording():
    scanner = licenses.LicenseScanner(licenses.WORDINGS)
    header = ("This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
              "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    notice = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    cases = [(header.format(*x), license_id) for *x, license_id in [
        ("program", "General", "2", "GPL-2.0"), ("program", "General", "3", "GPL-3.0"), ("library", "General", "2", "GPL-2.0"),
        ("library", "Library General", "2", "LGPL-2.0"), ("library", "Lesser General", "2.1", "LGPL-2.1"),
        ("program", "Lesser General", "3", "LGPL-3.0"), ("program", "Affero General", "3", "AGPL-3.0")]]
    cases += [(notice.format(x), f"CC-BY{y}-4.0") for x, y in [
        ("", ""), ("-NonCommercial", "-NC"), ("-ShareAlike", "-SA"), ("-NonCommercial-ShareAlike", "-NC-SA"), ("-NoDerivatives", "-ND"),
        ("-NonCommercial-NoDerivatives", "-NC-ND"), ("-NonCommercial-NoDerivs", "-NC-ND")]]
    cases += [("All rights\nreserved", "proprietary"), ("All rights  reserved.", "proprietary")]
    assert [[n[0] for n in scanner.scan(f"Some prose. {text} More prose.")] for text, _ in cases] == [[x] for _, x in cases]


def test_languages_of_held_out_texts(spark, data_dir, empty):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    model = language.learn_languages(table.filter("doc_id % 2 = 0"))
    found = language.identified(table.filter("doc_id % 2 = 1 AND length(text) > 100"), model).join(table, "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.95 * found.filter("lang IS NOT NULL").count()
    assert model.predict(None) == model.predict("12 34 !") == ("und", 0.0)
    assert language.identified(empty, model).count() == 0
    assert language.learn_languages(empty).predict("text") == ("und", 0.0)


def test_languages_are_learned_from_all_letter_triples(spark):
    def plain(text):
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        line = [ord(c) for c in f" {' '.join(words)} "] if words else []
        return [(((a * 0x9E3779B97F4A7C15 + b) * 0xC2B2AE3D27D4EB4F + c) * 0xD6E8FEB86659FD93) % 2**64 >> 48
                for a, b, c in zip(line, line[1:], line[2:], strict=False)]

    texts = ["The  river,\n7th stone-light", "İstanbul ΟΔΟΣ Δ", "x² Ⅷ ½ e\u0301a", "𐐀𐐁 日本語", "a", " 12 !", "", None, "same same same"]
    assert [language.triples(t).tolist() for t in texts] == [plain(t) for t in texts]

    rows = [(i, t, ["en", "fr", None][i % 3], None, None) for i, t in enumerate(texts * 2)]
    counts = np.zeros((2, language.FEATURES))
    for _, text, lang, *_ in rows:
        for feature in plain(text) if lang else []:
            counts[["en", "fr"].index(lang), feature] += 1
    learned = language.learn_languages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert learned.languages == ["en", "fr"]
    assert np.array_equal(learned.weights, language.LanguageModel(["en", "fr"], counts).weights)


def test_repeats_equal_a_search_of_all_strings(docs, empty):
    found = {(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.without_repeats(docs).collect()}
    rows = sorted(((r["doc_id"] if r["doc_id"] is not None else 10**9, (r["text"] or "").encode()) for r in docs.collect()))
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc_id)
    want = set()
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        want.add((doc_id if doc_id < 10**9 else None, len(text), sum(gone), sum(1 for x in bytes(gone).split(b"\0") if x), kept))
    assert found == want
    assert repeats.without_repeats(empty).count() == 0


def test_different_endings_of_a_shared_passage_stay(spark):
    # Made-up texts of one phrase each, with the same trigger; the first 31 bits of their hashes are equal.
    shared = "bnqawdkeqruwmaiqwyweqbmsuqwaedrtyzewbmjm"
    rows = [(i, shared + end, None, None, None) for i, end in enumerate(["flypjxietstldwbttuqt", "dhrktemsnrafmpczbrkb"])]
    assert [r["n_removed"] for r in repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()] == [0, 0]


def test_licenses_told_by_their_clauses_tags_and_denials():
    scanner = licenses.LicenseScanner(licenses.WORDINGS)
    opening = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met: 1. Keep this notice. 2. Reproduce this notice.")
    cases = {
        f"{opening} THIS SOFTWARE IS PROVIDED as it is. Neither the name counts here.": "BSD-2-Clause",
        f"{opening} 3. Neither the name of the holder nor of others may be used.": "BSD-3-Clause",
        f"{opening} 3. All advertising materials must name us. 4. Neither the name may be used.": "BSD-4-Clause",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "The author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "This file is not licensed under the MIT License.": None, "Files here are no longer licensed under the MIT License.": None,
        **{f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{v}": f"EPL-{v}"
           for v in ("1.0", "2.0")},
    }
    assert {text: next((notice[0] for notice in scanner.scan(text)), None) for text in cases} == cases


@pytest.mark.parametrize("words", [25, 40, 80, 200])
def test_passages_with_a_fifth_of_the_words_edited_are_found(words):
    rng = random.Random(words)
    texts = [sentence(rng, words) for _ in range(60)]
    index, found = decontamination.ItemIndex(list(enumerate(texts))), 0
    for item, text in enumerate(texts):
        edited = text.split()
        for at in rng.sample(range(words), words // 5):
            edited[at] = rng.choice(["", "other", edited[at] + " more"])
        document = f"{sentence(rng, 50)} {' '.join(edited)} {sentence(rng, 50)}"
        found += item in {hit[0] for hit in index.search(document)}
    assert found >= 0.9 * len(texts)


def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(packing.tokenizer_file())
    known.encode_special_tokens = True
    encoder, rng = packing.TextEncoder(packing.tokenizer_file()), random.Random(6)
    letters = " \t\n\r\u00a0\u2003\u200b\x00'’.,-_<|>aeiouxyzstlmdrvAEßéñ漢字かنم٣²Ⅷ½0123🙂\u0301"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["a  b   c\n\n d\t\te ", " \n x", "it's 12,5 é\xa0 ü \n y", "x\x1c !\x1c?", "<|endoftext|> a"]
    texts += ["it's we'll  I'VE<|endoftext|>  \n\n end  ", "x" * 20_000, " " * 5_000 + "a", "ab" * 10_000, "", sentence(rng, 500)]
    for text in texts:
        assert encoder.ids(text) == np.array(known.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_stages_accept_columns_named_like_their_own(spark, docs):
    names = ["found", "learn", "row", "part", "own", "score", "block"]
    extra = docs.select("*", *[F.lit("extra").alias(name) for name in names])
    labels = spark.createDataFrame([(i, 1, 0, "x") for i in range(0, 40, 2)], "doc_id long, quality int, toxic int, found string")
    items = spark.createDataFrame([(1, sentence(random.Random(9), 20), "x")], "item_id long, text string, found string")
    stages = [lambda d: quality.of_good_quality(d, labels), simhash.without_near_duplicates,
              lambda d: decontamination.without_benchmark_passages(d, items), personal_data.redacted]
    for stage in stages:
        kept = stage(extra)
        assert kept.columns == extra.columns
        assert kept.filter(" or ".join(f"{name} <> 'extra'" for name in names)).isEmpty()
    assert packing.pack_documents(extra, packing.tokenizer_file()).count() > 0
