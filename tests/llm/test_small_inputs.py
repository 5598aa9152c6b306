"""All operators on small made-up rows: against brute force, round trips, and odd inputs."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import (chat_windows, lattice_likelihood, license_alignment, ngram_join,
                         paragraph_sketch, quality_gam, retrieval_packing, source_mixing, voronoi_knn)
from marquee.llm.tokens import word_tokens
from marquee.llm.words import words

DOCS = "doc_id long, text string, source string, lang string, n int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, blank, one word, one very long, copies; `n` clashes with inner names."""
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["the", "Été", "x<|im_end|>", "license"]
    rows = [(0, None, None, None, 1), (1, "", "a", "en", 1), (2, " \n\t", "b", None, 1), (3, "Word", "a", "en", 1),
            (4, "long text " * 6000, "c", "en", 1)]
    for i in range(5, 120):
        size = rnd.choice((1, 3, 5, 6, 7, 8, 9, 12, 20, 60))
        text = [rnd.choice(vocabulary) for _ in range(size)]
        if i > 10 and rnd.random() < 0.6:
            text = (rows[rnd.randrange(5, len(rows))][1]).split(" ")
            if rnd.random() < 0.7:
                text[rnd.randrange(len(text))] = rnd.choice(vocabulary)
        rows.append((i, " ".join(text), rnd.choice(("a", "a", "a", "b", "c", None)), "en", 1))
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


def brute_force_groups(rows):
    sets = {}
    for i, text in rows:
        found = words(text)
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def test_near_duplicate_groups_match_brute_force(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert found == brute_force_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_long_near_duplicates_match_brute_force(spark):
    rnd = random.Random(9)
    # Made-up texts of 500 to 5,000 words that share long passages, and copies with few or many changes.
    passage = [f"p{rnd.randrange(900)}" for _ in range(900)]
    rows = []
    for i in range(14):
        own = passage + [f"v{rnd.randrange(400)}" for _ in range(rnd.choice((50, 300, 1200, 4000)))]
        for k, changes in enumerate((0, 0.01, 0.027, 0.032, 0.2)):
            rows.append((5 * i + k, " ".join(w if rnd.random() >= changes else f"x{rnd.random()}" for w in own)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(table).collect()}
    assert found == brute_force_groups(rows) and len({c for _, c in found.values()}) > 14


def test_texts_that_share_a_passage_are_not_paired(spark, monkeypatch):
    rnd = random.Random(4)
    # Made-up texts in fours: each four share 20 words in a row, and nothing else.
    passages = [[f"p{rnd.random()}" for _ in range(20)] for _ in range(60)]
    rows = [(4 * i + k, " ".join(passage + [f"v{rnd.random()}" for _ in range(40)]))
            for i, passage in enumerate(passages) for k in range(4)]
    compared, all_pairs = [], ngram_join._all_pairs

    def counted(entries):
        pairs = all_pairs(entries)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(ngram_join, "_all_pairs", counted)
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("doc_id = component_id").count() == len(rows)
    assert compared == [0]


def test_packing_covers_every_id_once(docs):
    encode = word_tokens(TOKENIZER).encode
    pieces = retrieval_packing.pack(docs, TOKENIZER, window=256).toPandas()
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() == own.doc_tokens.iloc[0] == len(encode(row.text)) // 4 + 1
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        size = int(own.length.sum())
        assert size <= 256 and size & (size - 1) == 0


def test_related_documents_meet_wherever_they_are_stored(spark, monkeypatch):
    monkeypatch.setattr(retrieval_packing, "SHARD_DOCUMENTS", 40)
    monkeypatch.setattr(retrieval_packing, "SHARD_TOKENS", 40 * 128)
    rnd = random.Random(5)
    # Made-up texts on eight subjects, each with words of its own, stored in turn.
    subjects = [[f"{a}{b}" for b in ("stone", "river", "cloud", "tree", "moon", "bird")]
                for a in ("red", "old", "ice", "sun", "sea", "fog", "owl", "elm")]
    rows = [(i, " ".join(rnd.choices(subjects[i % 8], k=50))) for i in range(320)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = retrieval_packing.pack(table, TOKENIZER, window=2048).toPandas()
    found["subject"] = found.doc_id % 8
    full = found[found.groupby("sequence_id").length.transform("sum") == 2048]
    shares = full.groupby("sequence_id").subject.agg(lambda x: x.value_counts().iloc[0] / len(x))
    assert len(shares) > 5 and shares.mean() > 0.7


def test_cached_tokens_equal_the_tokenizer():
    rnd = random.Random(1)
    tokens = word_tokens(TOKENIZER)
    for _ in range(500):
        text = "".join(rnd.choice("aB'sétlIª²_1 .!\n\x1c\x85\xa0µİ日́") for _ in range(30))
        assert np.frombuffer(tokens.encode(text), np.uint32).tolist() == \
            tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_equal_the_tokenizer():
    tokens = word_tokens(TOKENIZER)
    # Made-up texts with each character up to U+0300.
    texts = [None, "", *(f"a{chr(i)}b1{chr(i)},{chr(i)} 'S don't{chr(i)}LL <|endoftext|>" for i in range(0x300))]
    for text, own in zip(texts, tokens.encode_all(pa.array(texts)), strict=True):
        assert own.tolist() == tokens.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_neighbours_are_ordered_by_all_their_common_terms():
    rnd = np.random.default_rng(3)
    ids = [np.minimum(rnd.zipf(1.3, 80), 500).astype(np.uint32) for _ in range(60)]
    frequencies = np.bincount(np.concatenate([np.unique(x) for x in ids]), minlength=501)
    corpus = retrieval_packing.Corpus(60, 80.0, frequencies)

    def score(i):
        terms, counts = np.unique(ids[i], return_counts=True)
        shared = np.isin(terms, ids[0])
        counts = counts[shared]
        return (corpus.idf(terms[shared]) * counts * 2.2 / (counts + 1.2)).sum()

    scores = np.array([score(i) for i in retrieval_packing.Shard(ids, corpus).neighbours(0)])
    assert len(scores) == 60 and (np.diff(scores) < 1e-4).all()


def test_packing_reads_the_stored_ids_once(docs):
    plan = retrieval_packing.pack(docs, TOKENIZER)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("MapInArrow") == 1


def test_sources_come_near_their_targets(docs):
    found = source_mixing.sample_copies(docs).toPandas()
    total = found["size"].sum()
    found["taken"] = found["size"] * found.copies
    assert len(found) == docs.count() and found.copies.between(0, 3).all()
    by_source = found.groupby("source", dropna=False).agg({"target": "first", "source_size": "first"})
    assert abs(by_source.target.sum() - total) < 1e-6 * total
    assert (by_source.target <= 3 * by_source.source_size + 1e-6).all()
    assert source_mixing.mix(docs).count() == found.copies.sum()
    assert source_mixing.mix(docs).columns == docs.columns


def test_conversations_are_read_back(spark):
    rnd = random.Random(2)
    hostile = ["<|im_end|>", "<\\|", "a\\", "\n", "<|im_start|>assistant", "wörd " * 40, ""]  # made up
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2],
             None if rnd.random() < 0.1 else "".join(rnd.choices(hostile, k=4)))
            for c in range(8) for t in range(rnd.randrange(1, 30))] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_windows.conversation_digests(turns, budget=400, history=80).collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in
               ("".join(f"{role}\n{text}\n" for role, text in own), loss)]
        row = found[conv]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(own), sha[0], len(loss), sha[1])
    windows = chat_windows.format_windows(turns, budget=400, history=80)
    assert windows.where("window > 0 and conv_id = 1 and segments[0].role != 'system'").count() == 0


def test_fingerprints_show_edits():
    texts = [" ".join(f"w{i * j % 97}" for j in range(200)) for i in range(1, 6)]
    edited = [t[:len(t) * 3 // 4] + " other words here" * 10 for t in texts]
    a, b = paragraph_sketch.Words(texts + ["", ""]), paragraph_sketch.Words(edited + ["", "x"])
    near = paragraph_sketch.likeness(a, b)
    assert (near[:5] > 0.5).all() and (near[:5] < 1).all() and near[5:].tolist() == [1.0, 0.0]
    assert (paragraph_sketch.likeness(a, a) == 1).all()
    assert paragraph_sketch.fingerprints(a) == paragraph_sketch.fingerprints(paragraph_sketch.Words(texts + ["", ""]))
    levels = np.maximum(a.levels, b.levels)
    (keys_a, text_a), (keys_b, text_b) = a.digests(levels), b.digests(levels)
    for i in range(5):
        own, other = set(keys_a[text_a == i].tolist()), set(keys_b[text_b == i].tolist())
        assert near[i] == pytest.approx(1 - len(own ^ other) / (len(own) + len(other)))


def test_base_scores_follow_the_counts(docs):
    training = docs.where("doc_id % 7 != 2").select("text", F.col("lang").alias("kind"))
    found = {r.doc_id: r for r in lattice_likelihood.score_texts(docs, training, TOKENIZER).collect()}
    counts = Counter()
    for row in training.collect():
        counts.update([*words(row.text), "end"])
    total = sum(counts.values())
    for row in docs.collect():
        own = [*words(row.text), "end"]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert found[row.doc_id].base_score == pytest.approx(base)
        assert found[row.doc_id].n_known == sum(counts[w] > 0 for w in own)
        assert found[row.doc_id].score < 0


def test_lattice_sums_all_segmentations():
    vocabulary = lattice_likelihood.Vocabulary([(b"ab", False), (b"bc", True), (b"abc", True)])
    scores = np.log(np.random.default_rng(1).random(2 * vocabulary.size))
    number = {p: int(vocabulary.find(np.array([vocabulary._code(*p)], np.uint64))[0])
              for p in ((b"a", False), (b"b", False), (b"c", True), (b"ab", False), (b"bc", True), (b"abc", True))}
    value = lambda piece, ends, first: np.exp(scores[number[piece, ends] + (vocabulary.size if first else 0)])
    # Pieces at byte 0 have scores of their own.
    first, rest = (True, False) if lattice_likelihood.Lattice([b"abc"], vocabulary).arcs[0][0][2][0] >= vocabulary.size \
        else (False, True)
    expected = value(b"a", False, first) * value(b"b", False, rest) * value(b"c", True, rest) \
        + value(b"ab", False, first) * value(b"c", True, rest) + value(b"a", False, first) * value(b"bc", True, rest) \
        + value(b"abc", True, first)
    got = np.exp(lattice_likelihood.Lattice([b"abc"], vocabulary).log_probability(scores)[0])
    assert got == pytest.approx(expected)


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(200)]
    rows += [(500, None), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (502, [float("nan")] * 6), (503, []), (520, [1.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {tuple(r) for r in voronoi_knn.top_k(data.where("vec_id % 20 = 0"), data, k=7).collect()}
    whole = np.floor(64 * np.array([v for _, v in rows[:200]])).astype(int)
    expected = set()
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(200) if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert found == expected


def test_classifier_on_held_out_texts(spark):
    rnd = random.Random(6)
    plain = lambda: " ".join(rnd.choice("sun moon river stone tree walked under over".split()) for _ in range(30)) + "."
    rows = [(i, plain() if i % 3 else plain().upper().replace(" ", "!! ")) for i in range(300)] + [(300, None), (301, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 200)], "doc_id long, quality int")
    model = quality_gam.train(table, labels)
    found = dict(quality_gam.score(table, model).collect())
    assert all((found[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300)) and 0 <= found[300] == found[301] <= 1
    assert quality_gam.keep_good(table, model).columns == table.columns


def test_top_word_is_the_most_frequent_one():
    found = dict(zip(quality_gam.FEATURES, quality_gam.describe("buy buy Buy one two three four five six buy")))
    assert found["top_word"] == 0.4 and found["distinct_words"] == 0.7


def test_license_found_despite_changes():
    find = lambda text: [f[0] for f in license_alignment.find_licenses(text)]
    assert find("of the sea.\nLicensed under the\nApache License - version 2.0!") == ["Apache-2.0"]
    assert find("Licensed under CC BY-NC 4.0. Much later. All rights reserved.") == \
        ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]
    mit = " ".join(w.decode() for w in dict((n, t) for n, t, _ in license_alignment.templates() if len(t) > 100)["MIT"])
    assert find("x y z " * 50 + mit.replace("software", "program", 2) + " x" * 50) == ["MIT"]
    assert find("A license to walk under the trees") == find(None) == find("") == []


@pytest.mark.parametrize("copies", [1, 2, 3])
def test_licenses_in_a_row_are_all_found(copies):
    texts = {n: " ".join(w.decode() for w in t) for n, t, _ in license_alignment.templates() if len(t) > 60}
    for name, text in texts.items():
        # Made-up holders of the rights, and words before and after.
        stack = "".join(f" Copyright (c) 201{i} Jane Doe {text}" for i in range(copies))
        found = license_alignment.find_licenses("the sea of words " * 60 + stack + " and so on to the end" * 60)
        assert [(f[0], f[1]) for f in found] == [(name, 1.0)] * copies
        size = len(text.split())
        assert [f[2] for f in found] == [240 + 5 + i * (size + 5) for i in range(copies)]
    notice = "All rights reserved. " * copies
    assert len(license_alignment.find_licenses(f"one {notice} two")) == copies


def test_license_versions_and_variants_are_told_apart():
    names = lambda text: [f[0] for f in license_alignment.find_licenses(text)]
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at "
              "your option) any later version. This program is distributed in the hope that it will be useful, but "
              "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
              "PURPOSE. See the GNU {} Public License for more details.")
    for kind, version, name in (("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"),
                                ("Lesser General", "3", "LGPL-3.0"), ("Affero General", "3", "AGPL-3.0")):
        assert names(header.format(kind, version, kind)) == [name]
        assert names(f"It is licensed under the GNU {kind} Public License, version {version}.") == [name]
    assert names("Licensed under CC BY 3.0") == ["CC-BY-3.0"]
    assert names("Licensed under CC BY-SA 2.5") == ["CC-BY-SA-2.5"]
    assert names("Released under the Walrus License") == names("Licensed under the Apache License, Version 1.1") == []
    # Every text is found under its own name only, also where another one is a part of it.
    for name, template, _ in license_alignment.templates():
        assert names("one two " + " ".join(w.decode() for w in template) + " three") == [name]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert ngram_join.near_duplicate_groups(none).count() == 0
    assert retrieval_packing.pack(none, TOKENIZER).count() == 0
    assert source_mixing.mix(none).count() == 0
    assert license_alignment.scan_licenses(none).count() == 0
    model = quality_gam.train(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_gam.score(docs, model).where("score != 0.5").count() == 0
    assert lattice_likelihood.score_texts(none, none.select("text", F.col("lang").alias("kind")), TOKENIZER).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert voronoi_knn.top_k(vectors, vectors).count() == 0
