"""Corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewise.llm import contamination, quality, toxicity
from platewise.llm.components import connected_components
from platewise.llm.contamination import find_contamination
from platewise.llm.fingerprints import PrefixHashes, edited, neighbour_fingerprints
from platewise.llm.licenses import find_licenses
from platewise.llm.packing import Encoder, pack_documents, plan_sequences
from platewise.llm.sharding import assign_shards, shard_of
from platewise.llm.similar_sets import PARITY_WORDS, pairs_between_groups, similar_classes
from platewise.llm.url_filters import Rule, filter_pages
from platewise.llm.warc import capture_index, merge_runs, write_archives

DOCS = "doc_id long, text string, n_words string, shard string"


def some_texts(seed=3):
    """Random word sequences with copies, near copies, nulls, empty and long ones."""
    rnd = random.Random(seed)
    texts = [None, "", " \t\n", "one", "One", "two words", "été été"]
    for _ in range(12):
        words = [rnd.choice("abcdefgh") + str(rnd.randint(0, 40)) for _ in range(rnd.choice([4, 8, 60, 200]))]
        texts += [" ".join(words), " ".join(words)]
        for _ in range(6):
            near = list(words)
            for _ in range(rnd.randint(1, 4)):
                near[rnd.randrange(len(near))] = rnd.choice("xyz")
            texts.append(" ".join(near))
    return [*texts, "long " * 50_000]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_classes_equal_all_pairs(spark, size, percent):
    texts = some_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = similar_classes(docs(spark, texts), shingle_words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))
    }


def test_a_shared_footer_pairs_no_one(spark):
    rnd = random.Random(5)
    footer = " ".join(f"footer{i}" for i in range(30))
    texts = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(90)) + " " + footer for _ in range(400)]
    texts += [t.replace("footer7", "changed") for t in texts[:3]]
    held = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3).cache()
    # Equal parity bits rule no pair out, so all that share a rare member are returned.
    same = F.array(*[F.lit(0).cast("long")] * PARITY_WORDS)
    sets = held.select("id", F.lit(117).cast("long").alias("n"), same.alias("bits"), F.col("id").alias("group"))
    pairs = pairs_between_groups(sets, held, 4, 85, lambda df, name: df.cache())
    assert sorted(tuple(r) for r in pairs.distinct().collect()) == [(0, 400), (1, 401), (2, 402)]
    found = similar_classes(held.withColumnRenamed("id", "doc_id"), shingle_words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 400 for i in range(403)}


def versions(rnd, edits):
    """One text with as many words replaced as ``edits`` says of each version."""
    base = [f"base{i}" for i in range(200)]
    texts = []
    for count in edits:
        words = list(base)
        for at in rnd.sample(range(200), count):
            words[at] = f"new{rnd.randrange(10**9)}"
        texts.append(" ".join(words))
    return texts


def open_sets(spark, texts):
    """Texts of 197 shingles as sets in groups of their own, with parity bits that rule no pair out."""
    held = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3).cache()
    same = F.array(*[F.lit(0).cast("long")] * PARITY_WORDS)
    n = {i: len({tuple(t.split()[k : k + 4]) for k in range(197)}) for i, t in enumerate(texts)}
    assert set(n.values()) == {197}
    return held.select("id", F.lit(197).cast("long").alias("n"), same.alias("bits"), F.col("id").alias("group")), held


def test_versions_of_one_text_are_paired_once_and_only_if_they_may_be_linked(spark):
    texts = versions(random.Random(8), [12] * 80)
    texts += [t.replace(t.split()[50], f"changed{i}") for i, t in enumerate(texts[:3])]
    sets, held = open_sets(spark, texts)
    pairs = pairs_between_groups(sets, held, 4, 85, lambda df, name: df.cache())
    assert sorted(tuple(r) for r in pairs.collect()) == [(0, 80), (1, 81), (2, 82)]


def test_no_link_between_versions_of_one_text_is_lost(spark):
    rnd = random.Random(9)
    texts = versions(rnd, [rnd.randrange(9) for _ in range(80)])
    sets, held = open_sets(spark, texts)
    runs = [{tuple(t.split()[k : k + 4]) for k in range(197)} for t in texts]
    links = {
        (a, b) for a, b in itertools.combinations(range(80), 2)
        if 100 * len(runs[a] & runs[b]) >= 85 * len(runs[a] | runs[b])
    }
    assert 500 < len(links) < 3000
    pairs = pairs_between_groups(sets, held, 4, 85, lambda df, name: df.cache())
    assert links <= {tuple(r) for r in pairs.collect()}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(20)] + [(100, x) for x in range(101, 120)] + [(7, 7), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("per_pass", [1 << 20, 20])
def test_contamination_equals_plain_search(spark, monkeypatch, per_pass):
    monkeypatch.setattr(contamination, "BYTES_PER_PASS", per_pass)
    items = [(1, "A b, c d e"), (2, "c d e f"), (2, "c d e f"), (3, "zz"), (4, None), (None, "q r s")]
    texts = [None, "", "x a b c d e f y", "ZZ zz", "c d", "a b c d", "q r s t", "b c. D e " * 50]
    words = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    expected = {}
    for i, text in enumerate(texts):
        have, hit, named = words(text), set(), set()
        for key, item in items:
            want = words(item)
            size = min(3, len(want))
            for a in range(len(want) - size + 1 if size else 0):
                for b in range(len(have) - size + 1):
                    if have[b : b + size] == want[a : a + size]:
                        hit.update(range(b, b + size))
                        named.update([str(key)] if key else [])
        expected[i] = (len(have), len(hit), sorted(named))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs(spark, texts), benchmark, window=3)
    assert found.columns == ["doc_id", "text", "shard", "n_words", "n_hit", "item_ids"]
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == expected
    nothing = find_contamination(docs(spark, texts), benchmark.limit(0)).agg(F.sum("n_hit")).first()[0]
    assert nothing == 0


def test_prefix_hashes_compare_spans():
    a, b = PrefixHashes("xabcabcdz"), PrefixHashes("abcdabc")
    assert a.span(1, 4) == a.span(4, 7) == b.span(0, 3) != b.span(1, 4)
    assert a.common_extension(4, b, 0) == 4
    assert a.common_extension(0, b, 0) == 0


def test_fingerprints_follow_the_order_of_keys(spark):
    texts = some_texts()
    found = {r.doc_id: r for r in neighbour_fingerprints(docs(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        following = plain[(i + 1) % len(plain)]
        assert found[i].edited_sha256 == hashlib.sha256(edited(text, following).encode()).hexdigest()
        assert found[i].n_chars == len(text)
        assert (found[i].fingerprint == found[(i + 1) % len(plain)].fingerprint) == (text == following)
    assert neighbour_fingerprints(docs(spark, texts).limit(0)).count() == 0


def test_packing_is_whole_and_tight(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = some_texts()
    with open(tokenizer, encoding="utf-8") as file:
        encode = Encoder(file.read())
    lengths = [len(x) + 1 for x in encode(pa.array(texts, pa.string()))]
    rows = pack_documents(docs(spark, texts), tokenizer, capacity=256).collect()
    by_sequence, by_document = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append((r.start, r.length))
    for places in [*by_sequence.values(), *by_document.values()]:
        end = 0
        for start, length in sorted(places):
            assert start == end
            end += length
    assert all(sum(n for _, n in places) <= 256 for places in by_sequence.values())
    assert [sum(n for _, n in by_document[i]) for i in range(len(texts))] == lengths
    assert pack_documents(docs(spark, texts).limit(0), tokenizer).count() == 0


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rnd = Tokenizer.from_file(path), random.Random(5)
    with open(path, encoding="utf-8") as file:
        encode = Encoder(file.read())
    parts = [*"abzIT's.!\t1 =<|\n", "̸", "é", "İ", " ", "<|endoftext|>", "'ll", "'S"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 30))) for _ in range(3000)]
    expected = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encode(pa.array(texts))] == expected


def test_plan_uses_every_piece_and_few_sequences():
    rnd = random.Random(1)
    for _ in range(20):
        counts = {rnd.randint(1, 100): rnd.randint(1, 50) for _ in range(rnd.randint(1, 30))}
        plan, used = plan_sequences(counts, 100), {}
        for lengths, n in plan:
            assert sum(lengths) <= 100
            for x in lengths:
                used[x] = used.get(x, 0) + n
        assert used == counts
        least = max(-(-sum(x * n for x, n in counts.items()) // 100), sum(n for x, n in counts.items() if x > 50))
        assert sum(n for _, n in plan) <= 1.25 * least + 1


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(20_000).withColumn("shard", F.lit("old"))
    rows = assign_shards(keys, "id", [1, 1, 2], slot="slot").withColumn("grown", shard_of(F.col("id"), [1, 1, 2, 1]))
    found = rows.collect()
    assert all(r.grown in (r.shard, 3) for r in found)
    for shard, share in enumerate([0.25, 0.25, 0.5]):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
        assert abs(len(slots) / len(found) - share) < 0.02


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    link = '<head><link rel="canonical" href="{}"></head>'
    refresh = "<meta http-equiv='refresh' content='0; url={}'>"
    pages = [
        (1, "https://www.Bad.example/x?q", None),
        (2, "http://mirror.example/a", link.format("https://bad.example/x")),
        (3, "http://hop.example/", refresh.format("http://mirror.example/a")),
        (4, "http://good.example/a", link.format("//mirror.example/a")),
        (5, "http://other.example", ""),
        (6, "no scheme", link.format("https://bad.example/x")),
        (7, None, None),
    ]
    rules = [Rule("block", "bad.example/"), Rule("allow", "good.example/"), Rule("allow", "example/zzz")]
    found = filter_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        1: ("www.bad.example", "/x", "bad.example/", "block"),
        2: ("mirror.example", "/a", None, "block"),
        3: ("hop.example", "/", None, "block"),
        4: ("good.example", "/a", "good.example/", "allow"),
        5: ("other.example", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_licences_are_found_anywhere(spark):
    filler = "plain words without any meaning " * 40
    texts = [
        None,
        filler,
        filler + "LICENSED under the Apache License, version 2.0! " + filler,
        "released under the MIT license",
        "Licensed under the moon",
    ]
    found = {(r.doc_id, r.license) for r in find_licenses(docs(spark, texts)).collect()}
    assert found == {(2, "Apache-2.0"), (3, "MIT")}


def test_related_licences_are_told_apart(spark):
    terms = "You can redistribute it under the terms of the GNU {} General Public License as published"
    shared = "This work is licensed under a Creative Commons {} 4.0 International License."
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = [
        terms.format("Affero"),
        terms.format("Lesser"),
        terms.format(""),
        shared.format("Attribution"),
        shared.format("Attribution-ShareAlike"),
        grant + ".",
        grant + ", provided that the above copyright notice and this permission notice appear in all copies.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ]
    found = {(r.doc_id, r.license) for r in find_licenses(docs(spark, texts)).collect()}
    assert found == {(0, "AGPL-3.0"), (1, "LGPL"), (3, "CC-BY-4.0"), (4, "CC-BY-SA-4.0"), (6, "ISC"), (7, "CC0-1.0")}


def test_ordinary_licence_statements_are_found(spark):
    # Statements as projects write them; the texts around them are made up.
    texts = {
        "This project is licensed under the MIT License": {"MIT"},
        "# SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
        "# SPDX-License-Identifier: MIT": {"MIT"},
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.": {"GPL-3.0"},
        "This work is licensed under CC BY 4.0": {"CC-BY-4.0"},
        "Creative Commons Attribution 3.0 Unported License": {"CC-BY-3.0"},
        "Released under the MIT License": {"MIT"},
        "licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "licensed under the GNU General Public License": {"GPL"},
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": {"LGPL"},
        "Our driving licence is under review, and the terms of the public are mild.": set(),
    }
    found = find_licenses(docs(spark, list(texts))).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_licence_texts_of_any_length_equal_plain_containment(spark):
    rnd = random.Random(11)
    vocabulary = [f"w{i}x" for i in range(300)]
    # Made-up licences of one word up to thousands.
    notices = [(f"L{n}", " ".join(rnd.choices(vocabulary, k=n))) for n in (3, 5, 16, 17, 40, 300, 2500)]
    texts = [None, "", "w1x"]
    for share in (0.0, 0.01, 0.03, 0.05, 0.1):
        for _, notice in notices:
            words = [rnd.choice(vocabulary) if rnd.random() < share else w for w in notice.split()]
            filler = rnd.choices(vocabulary, k=rnd.randint(0, 3000))
            texts.append(", ".join([*filler, *words, *filler[:50]]))

    def runs(words, size):
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(r"\w+", text or "")
        for name, notice in notices:
            sought = notice.split()
            size, stride = min(5, len(sought)), 16
            while stride < len(sought):
                stride *= 2
            template = runs(sought, size)
            shares = {a: len(template & runs(words[a : a + 2 * stride], size)) / len(template) for a in range(0, len(words), stride)}
            held = {a: x for a, x in shares.items() if x >= 0.8}
            if held:
                expected[i, name] = (max(held.values()), min(held), len(held))
    found = {(r.doc_id, r.license): (r.containment, r.first_word, r.n_places) for r in find_licenses(docs(spark, texts), notices).collect()}
    assert found == expected
    assert len({name for _, name in found}) == len(notices)


def test_archives_round_trip(spark, scratch_dir):
    pages = [
        (5, "http://b.example/1", "<p>\r\n\r\nWARC/1.1\r\nsame</p>"),
        (2, "http://a.b.example/2 x", "<p>\r\n\r\nWARC/1.1\r\nsame</p>"),
        (7, None, None),
        (8, "http://z.example", ""),
        (9, "http://b.example/0", "é" * 9000),
    ]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch_dir}/w")
    found = capture_index(spark, f"{scratch_dir}/w").collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert {r.id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in found} == {
        i: (len((t or "").encode()), digest(t), {5: 2, 8: 7}.get(i)) for i, _, t in pages
    }
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)


@pytest.mark.parametrize("count", [0, 1, 2, 5, 8])
def test_runs_merge_in_order(count):
    rnd = random.Random(count)
    rows = [[{"url_key": str(rnd.randint(0, 9)), "timestamp": "", "id": rnd.randint(0, 9)} for _ in range(rnd.randint(0, 9))] for _ in range(count)]
    order = lambda r: (r["url_key"], r["id"])
    merged = list(merge_runs([sorted(run, key=order) for run in rows]))
    assert [order(r) for r in merged] == sorted(order(r) for run in rows for r in run)


def test_votes_tell_bad_texts_without_labels():
    good = "Some plain words make a sentence here, and none of them comes back again."
    texts = [good] * 80 + [good.upper().replace(" ", "!! ")] * 6 + ["stop stop stop stop go go go go " * 5] * 6 + [None, ""]
    cast = quality.votes(pa.array(texts))
    label = quality.posteriors({v: 20 * cast.count(v) for v in cast})
    assert label[cast[0]] > 0.9
    assert label[cast[80]] < 0.1 and label[cast[86]] < 0.1


def test_scorer_learns_from_few_rows_whatever_is_repeated(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality, "_fit_linear", lambda *given: fitted.append(given))
    texts = [None] * 300 + ["one text that stands everywhere"] * 300 + [f"text number {i}" for i in range(100)]
    quality.fit_quality(docs(spark, texts), most_rows=40)
    features, _, weight = fitted[0]
    assert len(features) < 40
    assert weight.max() == 30 and (np.sort(weight)[:-1] == 1).all()


# Insults and their disguises are made up for the test.
def test_disguised_words_are_restored(spark):
    model = toxicity.letter_model(docs(spark, ["the idiot and the stupid loser", "an idiot stood still"] * 5))
    found = toxicity.disguised(pa.array(["an 1d10t!!", "so stuuupid", "you l o s e r", "plain text, 12 of!! it$$$"]))
    assert [(row, toxicity.restore(word, model)) for row, word in found] == [(0, "idiot"), (1, "stupid"), (2, "loser")]


# Insults and their disguises are made up for the test.
@pytest.mark.parametrize(
    ("text", "plain"),
    [
        ("so stuupid", "stupid"), ("an id-iot", "idiot"), ("an id.iot.", "idiot"), ("you_are_an_id_iot", "idiot"),
        ("a r a t", "rat"), ("r a t", "rat"), ("a s  c  u  m", "scum"), ("s - c - u - m", "scum"),
        ("an a$$!", "ass"), ("an asshoole", "asshole"), ("a stuupid-looking one", "stupid"),
    ],
)
def test_no_disguise_hides_a_word(spark, text, plain):
    reader = toxicity.Reader(toxicity.letter_model(docs(spark, ["stupid idiot rat scum ass asshole"])))
    wanted = toxicity.split_words(pa.array([plain]), toxicity.ALPHANUMERIC).hashes[0]
    assert any(wanted in units[0] for _, _, units in reader.units(pa.array([text])))


def test_toxic_documents_score_higher_when_held_out(spark):
    rnd = random.Random(2)
    plain = lambda: " ".join(rnd.choice(["river", "stone", "under", "light", "seven"]) for _ in range(30))
    texts = [plain() + (" what an idiot" if i % 4 == 0 else "") for i in range(200)]
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs(spark, texts), known)
    asked = [*texts[150:], "such an 1d1ot", None, ""]
    rows = toxicity.score_toxicity(docs(spark, asked), model, keep=["doc_id"]).collect()
    score = np.array([r.toxicity for r in sorted(rows)])
    toxic = np.array([i % 4 == 0 for i in range(150, 200)] + [True, False, False])
    assert ((score >= 0.5) == toxic).all()


def test_evidence_of_several_words_adds_up():
    # Invented words stand for toxic ones.
    words = ["blarg", "snork", "frump", "quibb", "zonky", "wexel", "plain"]
    hashes = toxicity.split_words(pa.array([" ".join(words)]), toxicity.ALPHANUMERIC).hashes
    known = dict(zip(words[:-1], [0.5, 2.0, 1.0, 0.25, 3.0, 0.75]))
    order = np.argsort(hashes[:-1])
    evidence = np.array(list(known.values()))[order]
    model = toxicity.ToxicityModel(np.zeros((27, 27, 27)), hashes[:-1][order], evidence, (1.0, 1.0, -3.0))
    rnd = random.Random(5)
    texts = [None, "", "plain", *[" ".join(rnd.choices(words, k=rnd.randint(1, 12))) for _ in range(50)]]
    reader = toxicity.Reader(model.letters)
    best, more = model.gather(reader, pa.array(texts))
    for i, text in enumerate(texts):
        found = sorted((known[w] for w in set((text or "").split()) if w in known), reverse=True)
        assert best[i] == (found[0] if found else toxicity._NONE)
        assert more[i] == pytest.approx(sum(x - 0.25 for x in found[1 : 1 + toxicity.FURTHER]))
    one, three = model.scores(reader, pa.array(["snork", "snork frump wexel"]))
    assert one < 0.5 < three
