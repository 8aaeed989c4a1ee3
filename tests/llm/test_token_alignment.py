"""Tokenizer alignment against a plain version, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import perfect_hash, token_alignment


@pytest.fixture(scope="module")
def files():
    names = token_alignment.BYTE_FILE, token_alignment.PIECE_FILE
    contents = []
    for name in names:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return contents


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made_up = [" ".join(rng.choice(["unbelievably", "Zürich", "tokens", "re-encode", "東京", "42,000", "x"]) for _ in range(n)) for n in (1, 7, 90, 6000)]
    odd = [None, "", " ", "  two  spaces\n\n", "<|endoftext|> as text", "▁ is a piece sign", "😀" * 30, "tab\tand\x00zero", "a" * 5000]
    return [*made_up, *odd, made_up[2], made_up[2]]


def plain(texts, files):
    """The same measures, one token and link at a time."""
    both = token_alignment.byte_level_tokenizer(files[0]), token_alignment.piece_tokenizer(files[1])
    documents, corpus = [], Counter()
    for text in texts:
        spans = []
        for own in both:
            at, out = 0, []
            for i in own.encode([text])[0] if text else []:
                out.append((at, at + len(own.tokens[i]), i))
                at += len(own.tokens[i])
            spans.append(out)
        whole = text and all(b"".join(own.tokens[i] for _, _, i in side) == f" {text}".encode() for own, side in zip(both, spans))
        a, b = spans if whole else ([], [])
        links = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e] if len(a) < 3000 else _swept(a, b)
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in (a, b)) if len(a) < 3000 else "")
            start = end
        documents.append((len(a), len(b), len(groups), links, ";".join(groups)))
        corpus.update(links)
    best = Counter()
    for (_, y), n in corpus.items():
        best[y] = max(best[y], n)
    return [
        (na, nb, ng, len(links), sum(corpus[p] == best[p[1]] for p in links), sum(corpus[p] for p in links), groups)
        for na, nb, ng, links, groups in documents
    ]


def _swept(a, b):
    links, j = [], 0
    for s, e, x in a:
        while b[j][1] <= s:
            j += 1
        k = j
        while k < len(b) and b[k][0] < e:
            links.append((x, b[k][2]))
            k += 1
    return links


@pytest.mark.parametrize("pairs", [1 << 22, 10])
def test_alignment_equals_the_plain_version(spark, files, texts, monkeypatch, pairs):
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", pairs)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    kept = texts if pairs > 10 else texts[:3] + texts[4:8]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(kept)], "doc_id bigint, text string, n_links string").repartition(3)
    found = {r["doc_id"]: r for r in token_alignment.align_tokenizers(rows, *files).collect()}
    assert len(found) == len(kept)
    for i, want in enumerate(plain(kept, files)):
        got = found[i]
        assert tuple(got[c] for c in token_alignment.MEASURES) == want[:6], kept[i]
        if want[0] < 3000:
            assert got["groups"] == want[6]


def test_tables_without_tokens(spark, files):
    rows = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert [r["n_a"] + r["count_sum"] for r in token_alignment.align_tokenizers(rows, *files).collect()] == [0, 0]
    assert token_alignment.align_tokenizers(rows.where(F.lit(False)), *files).count() == 0


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 50_000))
    shards = perfect_hash.shard_of(keys)
    rows = []
    for shard in np.unique(shards):
        sizes, bits, ordered = perfect_hash.build_shard(keys[shards == shard])
        rows.append((int(shard), sizes, bits, ordered.astype("<i8").tobytes()))
    table = perfect_hash.PerfectHash(rows)
    assert sorted(table.index(keys)) == list(range(len(keys)))
    assert (table.index(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert list(perfect_hash.PerfectHash([]).index(keys[:2])) == [-1, -1]
