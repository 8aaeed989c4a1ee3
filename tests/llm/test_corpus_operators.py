"""Corpus operators against plain versions of themselves, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import (
    byte_pairs, components, language_id, language_model, licences, mixing, near_duplicates, quality, shingles, toxicity,
    url_filter, vector_duplicates,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng, n):
    """Made-up English-like words."""
    return " ".join(rng.choice("the of and a in to it is was that he for on are with".split()) + rng.choice(["", "ing", "er", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Null and empty fields, repeated rows and ids, one very long text, near and exact copies."""
    rng = random.Random(7)
    base = sentence(rng, 200)
    near = base.rsplit(" ", 1)[0] + " end"
    texts = [None, "", " \n\t", "one", "one", base, base, near, sentence(rng, 60), "a b c " * 40, "x" * 3000, sentence(rng, 30000),
             "line one two\nline one two\n\nline one two", "ça $$ 東京 😀 %%   #", "Released under the MIT License."]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), None) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, base, "en", "a", 1), (3, "other text under a used id", "en", None, 2)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="module")
def clashing(odd):
    """The same rows with columns named like the operators' results."""
    names = ["token_ids", "n_tokens", "n_words", "failed_rules", "copies", "target", "language", "confidence", "score",
             "toxic_terms", "licences", "host", "rule", "verdict", "text_id", "class", "row", "id", "size", "links"]
    return odd.withColumns({name: F.lit("own") for name in names})


def model_of(spark):
    rng = random.Random(1)
    german = " ".join(rng.choice(["der", "und", "nicht", "schön", "zwischen", "für"]) for _ in range(300))
    return language_id.learn_trigrams(spark.createDataFrame([(sentence(rng, 300), "en"), (german, "de")], "text string, lang string"))


OPERATORS = {
    "encode": lambda df: byte_pairs.encode_texts(df, byte_pairs.vocabulary_path()),
    "ledger": quality.ledger,
    "licences": licences.scan_licences,
    "toxicity": lambda df: toxicity.score_toxicity(df, toxicity.Lexicon(("bad",), (3.0,), -3.0, 4.0)),
    "language": lambda df: language_id.identify(df, model_of(df.sparkSession), F.col("text"), F.col("lang"), F.lit(None).cast("string"), F.col("source")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_stays_and_clashing_names_do_no_harm(name, odd, clashing):
    plain = OPERATORS[name](odd)
    new = [c for c in plain.columns if c not in odd.columns]
    other = OPERATORS[name](clashing)
    as_text = [F.to_json(F.struct("doc_id", *new)).alias("r")]
    assert sorted(r["r"] for r in plain.select(*as_text).collect()) == sorted(r["r"] for r in other.select(*as_text).collect())
    assert plain.count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


STAGES = {
    "quality": quality.keep_good, "language": language_id.keep_identified,
    "near duplicates": near_duplicates.keep_one_of_each, "mixing": mixing.mix_documents,
}


@pytest.mark.parametrize("name", STAGES)
def test_stages_return_the_columns_they_get(name, odd, clashing):
    got = STAGES[name](clashing)
    assert got.columns == clashing.columns
    assert got.exceptAll(clashing.unionByName(clashing).unionByName(clashing)).isEmpty()
    assert STAGES[name](odd.limit(0)).count() == 0


def test_encoding_equals_the_tokenizer_library(odd, odd_rows):
    import tiktoken

    path = byte_pairs.vocabulary_path()
    codec = byte_pairs.BytePairCodec(byte_pairs.read_ranks(path))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ids, special_tokens={})
    rng = random.Random(3)
    letters = ["a", "the", "ing", " ", "  ", "\n", "é", "1", "---", "中", "😀", "'s", "\x00", "aaaa", "\xa0", "zq"]
    for text in ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    got = byte_pairs.decode_tokens(byte_pairs.encode_texts(odd, path), path).select("token_ids", "decoded").collect()
    want = [np.array(library.encode_ordinary(r[1] or ""), "<u4").tobytes() for r in odd_rows]
    assert Counter(bytes(r[0]) for r in got) == Counter(want)
    assert Counter(bytes(r[1]) for r in got) == Counter((r[1] or "").encode() for r in odd_rows)


def measured(text):
    text = text or ""
    found = WORD.findall(text)
    windows = Counter(zip(found, found[1:], found[2:]))
    again = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_measurements_and_ablation(odd, odd_rows):
    entries = quality.ledger(odd)
    got = entries.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter(measured(r[1]) for r in odd_rows)
    rules = {r["rule"]: r for r in quality.ablation(entries, "full-1").collect()}
    few = entries.where("n_words < 50")
    assert rules["few_words"]["rejected"] == few.count()
    assert rules["few_words"]["rejected_alone"] == few.where("failed_rules = 1").count()


def shingle_tuples(text):
    found = (text or "").lower().encode().split()
    return set(zip(*(found[i:] for i in range(5)))) if len(found) >= 5 else {tuple(found)} if found else set()


def test_near_duplicates_equal_comparing_all_pairs(spark, odd, odd_rows, monkeypatch):
    rng = random.Random(5)
    base = sentence(rng, 150).split()
    varied = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(0, 150, 3)]
    rows = odd_rows + [(100 + i, t, None, None, None) for i, t in enumerate(varied)]
    sets = [shingle_tuples(r[1]) for r in rows]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)  # several tiles for the large group
    df = spark.createDataFrame(rows, SCHEMA)
    classes = near_duplicates.near_duplicate_classes(df)
    joined = df.withColumn("text_id", near_duplicates.text_id(F.coalesce("text", F.lit("")))).join(classes, "text_id", "left")
    got = joined.select("doc_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0))).collect()
    assert Counter(map(tuple, got)) == Counter((r[0], n) for r, n in zip(rows, links))
    kept = near_duplicates.keep_one_of_each(df).collect()
    assert sum(r["doc_id"] is not None and r["doc_id"] >= 100 for r in kept) == 1
    assert sum(not shingle_tuples(r["text"]) for r in kept) == 3


def test_bands_reach_the_recall():
    bands, rows = shingles.choose_bands(0.8, 0.999)
    hasher, rng = shingles.BandHasher(bands, rows), np.random.default_rng(2)
    found = 0
    for _ in range(300):
        common, a, b = np.split(rng.integers(0, 1 << 63, 180, dtype=np.uint64), [160, 170])  # 160 of 180: J = 0.89
        found += bool(np.any(hasher(np.concatenate([common, a])) == hasher(np.concatenate([common, b]))))
    assert found >= 298


def test_vector_links_equal_comparing_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    vectors = [(centres[i % 30] + 0.35 * rng.standard_normal(16) * (i % 3)).astype(np.float32).tolist() for i in range(400)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], None, [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0, 2.0]]
    monkeypatch.setattr(vector_duplicates, "TILE_VECTORS", 64)  # several cells and tiles
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    unit = np.array(vectors[:402]) / np.linalg.norm(vectors[:402], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(402)
    for _ in range(402):
        label = np.where(near, label[None, :], 402).min(axis=1)
    want = {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(402)} | {i: (0, i) for i in range(402, 407)}
    got = vector_duplicates.vector_classes(df, "vec_id", "embedding").collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want
    assert vector_duplicates.vector_classes(df.limit(0), "vec_id", "embedding").count() == 0


def test_each_near_pair_of_vectors_meets_in_one_cell_only():
    rng = np.random.default_rng(5)
    rows = np.repeat(rng.standard_normal((150, 24)), 4, axis=0) + 0.4 * rng.standard_normal((600, 24))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = np.triu(rows @ rows.T >= 0.9, 1)
    member = vector_duplicates.cells_of(rows, rows[::40], math.sqrt(0.2))
    home = member.shape[1] - 1 - member[:, ::-1].argmax(axis=1)
    a, b = np.nonzero(near)
    meet = member[a] & member[b] & ((home[a][:, None] == np.arange(15)) | (home[b][:, None] == np.arange(15)))
    assert len(a) > 100 and (meet.sum(axis=1) == 1).all()
    turn = vector_duplicates.rotation(24)
    within = [pair for i, j in vector_duplicates.linked_pairs(rows, None, turn, 0.9) for pair in zip(i.tolist(), j.tolist())]
    assert sorted(within) == list(zip(a.tolist(), b.tolist()))
    across = [pair for i, j in vector_duplicates.linked_pairs(rows[:300], rows[300:], turn, 0.9) for pair in zip(i.tolist(), j.tolist())]
    assert sorted(across) == list(zip(*(x.tolist() for x in np.nonzero(near[:300, 300:]))))


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()}
    assert got == {i: 0 for i in range(51)} | {k: 100 for k in range(100, 140)} | {200: 200}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(6)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 10), None, rng.choices(["a", "b", "c", None], [60, 20, 15, 5])[0], None) for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    taken = Counter()
    for row in mixing.mix_documents(df).collect():
        taken[row["source"]] += len(row["text"].split())
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(row[1].split())
    targets = spark.createDataFrame([(float(sizes[s]), w) for s, w in zip(["a", "b", "c", None], [1.0, 2.0, 3.0, 1.0])], "source_size double, weight double")
    want = {r["source_size"]: r["target"] for r in mixing.with_targets(targets).collect()}
    assert math.isclose(sum(want.values()), sum(sizes.values()), rel_tol=1e-9)
    for source, size in sizes.items():
        assert want[size] <= 3 * size
        assert abs(taken[source] - want[size]) <= 0.02 * want[size] + 20
    again = mixing.mix_documents(df.repartition(7))
    assert again.exceptAll(mixing.mix_documents(df)).isEmpty()


def test_mix_fills_the_gap_that_a_very_long_document_leaves(spark):
    sizes = spark.range(6000).select(
        F.lit("=a").alias("source_key"), F.when(F.col("id") < 5, 300_000).otherwise(400).cast("bigint").alias("size"), "id",
    ).checkpoint()
    total = 5 * 300_000 + 5995 * 400
    targets = spark.createDataFrame([("=a", total, total / 2)], "source_key string, source_size bigint, target double")
    rows = sizes.withColumn("source", F.lit("a"))
    for seed in range(4):
        mixed = mixing.mix(rows, mixing.mixing_plan(sizes, targets, ["id"], seed), ["id"], F.col("size"), seed=seed)
        taken = mixed.agg(F.sum(F.col("size") * F.col("copies"))).first()[0]
        assert total / 2 - 400 <= taken <= total / 2


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame([
        (1, "http://a.example.org/es/x", None), (2, "https://B.Example.com/en/1", None), (3, "http://c.net/1#top", None), (4, None, None),
        (5, "no address", ""), (6, "http://d.net/old", '<link rel="canonical" href="https://x.com/de/9">'), (7, "http://e.net/", '<meta http-equiv="refresh" content="0; url=http://d.net/old">'),
        (8, "http://y.org/ok", '<LINK href="http://d.net/other" REL=canonical>'), (9, "http://d.net/other", '<link rel=canonical href="http://x.com/de/7">'),
        (10, "http://example.org/en/12", None), (11, "http://badexample.org/es/1", None),
    ], "page_id int, url string, html string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()}
    assert got == {
        1: ("example.org/es/", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"),
        6: (None, "block"), 7: (None, "block"),  # names of a blocked page
        8: ("org/", "allow"), 9: (None, "allow"),  # an allowed alias comes before a blocked one
        10: ("example.org/en/1", "block"), 11: ("org/", "allow"),
    }


def test_licences_by_sentence_rules(spark):
    mit = licences.SENTENCES[3] + ":\n\n" + licences.SENTENCES[4].replace(" ", "\n", 3) + "."
    texts = {1: "Some words\nReleased under the MIT License.", 2: mit, 3: licences.SENTENCES[3], 4: "license", 5: None,
             6: "Text. Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."}
    got = licences.scan_licences(spark.createDataFrame(list(texts.items()), "id int, text string")).collect()
    assert {r["id"]: r["licences"] for r in got} == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["Apache-2.0", "CC-BY-NC-4.0"]}


def test_licences_in_usual_notices_and_commented_headers(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    mit = "Copyright (c) X\n\n" + licences.SENTENCES[3].replace(", to deal", ", to\ndeal") + ":\n\n" + licences.SENTENCES[4].replace("shall be", "shall\nbe") + "."
    texts = {1: gpl.format(2), 2: gpl.format(3)}
    for i, sign in enumerate(["#", " *", "//"]):
        texts[10 + i] = "\n".join(f"{sign} {line}".rstrip() for line in mit.split("\n"))
        texts[20 + i] = "\n".join(f"{sign} {line}".rstrip() for line in ("Copyright (c) X\n\n" + gpl.format(2)).split("\n"))
    got = licences.scan_licences(spark.createDataFrame(list(texts.items()), "id int, text string")).collect()
    want = {1: ["GPL-2.0-or-later"], 2: ["GPL-3.0-or-later"]} | {10 + i: ["MIT"] for i in range(3)} | {20 + i: ["GPL-2.0-or-later"] for i in range(3)}
    assert {r["id"]: r["licences"] for r in got} == want


def test_toxic_terms_are_learnt_and_found_in_disguise(spark):
    rng = random.Random(8)  # the insults are made up for the test
    rows = [(sentence(rng, 80) + (" you zorble " + rng.choice(["grumfit", "snarkel"]) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert any("zorble".startswith(t) for t in lexicon.terms)
    tests = spark.createDataFrame([(0, sentence(rng, 80)), (1, sentence(rng, 60) + " Z0RBLE"), (2, sentence(rng, 60) + " zоrblе"), (3, None), (4, "")], "id int, text string")
    got = {r["id"]: r["score"] >= toxicity.TOXIC_FROM for r in toxicity.score_toxicity(tests, lexicon).collect()}
    assert got == {0: False, 1: True, 2: True, 3: False, 4: False}
    matcher = toxicity.Matcher(["trash"])
    assert matcher(toxicity.fold("the trash can, Trash!")) == [0]


def test_language_by_text_and_by_host(spark):
    model = model_of(spark)
    rows = [(i, "der und zwischen nicht schön für der", None, "x.de") for i in range(8)] + [(8, "123", None, "x.de"), (9, "the of and that with it", None, "y.com"), (10, "", "de", "x.de")]
    df = spark.createDataFrame(rows, "id int, text string, declared string, host string")
    found = language_id.identify(df, model, F.col("text"), F.col("declared"), F.lit(None).cast("string"), F.col("host"))
    got = {r["id"]: r["language"] for r in found.collect()}
    assert got == {i: "de" for i in range(9)} | {9: "en", 10: "und"}


def test_language_model_counts_exactly_and_beats_word_counts(spark, odd, odd_rows, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 20)  # most words are looked up by the join
    monkeypatch.setattr(language_model, "CLUSTERED_WORDS", 10)
    rng = random.Random(9)
    pairs = [" ".join(rng.choice(["red", "big", "old"]) + " " + rng.choice(["cat", "dog", "sun", "sky"]) for _ in range(50)) for _ in range(40)]
    rows = [*odd_rows, *[(50 + i, t, None, None, None) for i, t in enumerate(pairs)]]
    df = spark.createDataFrame(rows, SCHEMA)
    train = df.where("doc_id IS NULL OR doc_id % 4 > 0")
    model = language_model.fit(train)
    counts = Counter(w for r in rows if r[0] is None or r[0] % 4 for w in language_model.tokens(r[1]))
    total = sum(counts.values())
    assert (model.total, model.distinct) == (total, len(counts))
    scored = language_model.score(df, model, ["doc_id"]).collect()

    def plain(text):
        own = language_model.tokens(text)
        return len(own), sum(w in counts for w in own), round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), 3)

    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in scored) == Counter((r[0], *plain(r[1])) for r in rows)
    held_out = [r for r in scored if r["doc_id"] is not None and r["doc_id"] >= 50 and r["doc_id"] % 4 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_rare_words_get_classes_from_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 20)
    monkeypatch.setattr(language_model, "CLUSTERED_WORDS", 10)
    rng = random.Random(11)  # nouns and verbs are made up and share their endings
    endings = [a + b for a in "abcde" for b in "xyz"]
    nouns, verbs = ([f"{kind}{i}{rng.choice(endings)}" for i in range(300)] for kind in "nv")
    texts = [f"the {n} is" for n in nouns] * 3 + [f"they {v} it" for v in verbs] * 3
    model = language_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    tests = [(i, f"the {w} is") for i, w in enumerate([*nouns, *verbs])]
    got = {r["id"]: r["score"] for r in language_model.score(spark.createDataFrame(tests, "id int, text string"), model, ["id"]).collect()}
    assert min(got[i] for i in range(300)) > max(got[i] for i in range(300, 600)) + 0.5


def test_digests_of_a_known_text(spark, tmp_path):
    spark.createDataFrame([(1, "hello world"), (2, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in byte_pairs.token_digests(spark, str(tmp_path)).collect()}
    assert got[1]["decoded_sha256"] == hashlib.sha256(b"hello world").hexdigest()
    assert (got[2]["n_tokens"], got[2]["ids_sha256"]) == (0, hashlib.sha256(b"").hexdigest())


def test_token_ids_leave_a_batch_in_small_pieces():
    codec = byte_pairs.BytePairCodec(byte_pairs.read_ranks(byte_pairs.vocabulary_path()))
    texts = [f"text {i}" * (i % 3) for i in range(2 * byte_pairs.TEXTS_AT_ONCE + 1)]
    pieces = list(byte_pairs._encoded(codec, pa.array(texts), decode=True))
    assert [len(p) for p in pieces] == [byte_pairs.TEXTS_AT_ONCE, byte_pairs.TEXTS_AT_ONCE, 1]
    rows = [row for piece in pieces for row in piece.to_pylist()]
    assert rows == [{"ids": codec.encode(text), "decoded": text.encode()} for text in texts]


def test_rounds_of_clustering_do_not_send_word_ids_again():
    ids = np.sort(language_model.word_ids([b"%d" % i for i in range(10_000)]).view(np.uint64)).view(np.int64)
    found = np.arange(len(ids), dtype=np.int32)
    block = (0, (language_model._packed(ids), bytes(len(ids)), language_model._packed(found)))
    sent = list(language_model._neighbours([block], 4))
    assert sum(len(part) for _, (_, *parts) in sent for part in parts) < ids.nbytes / 2
    together = [*sent, *language_model._vocabularies([block], 4)]
    chosen = list(language_model._choose(together, None))
    assert np.array_equal(np.concatenate([c[1] for c in chosen]), ids)
    assert all((c[2] == 1).all() for c in chosen)
