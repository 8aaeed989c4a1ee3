"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, a group ends; a token of the first and one of the second are linked where
their bytes overlap.  How often two ids are linked in the whole corpus tells
which token of one vocabulary usually stands for a token of the other.

* Texts are encoded once, and their packed ids are written to the shared folder.
* The distinct id pairs get a minimal perfect hash, built in shards by tasks.
* Every task counts links in a dense vector indexed by that hash.  The vectors
  are summed as a tree, a few at a time, whatever the number of tasks.
* A second pass aligns the ids again and looks the counts up; stored keys
  verify each hit.

Pairs are counted and looked up in slices of a bounded number, each broadcast
on its own, so a large vocabulary costs further passes and not more memory.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.llm.byte_pairs import SPLIT_PATTERN
from shelfrank.llm.perfect_hash import PerfectHash, build_shard, shard_of
from shelfrank.llm.text import read_table
from shelfrank.session import ensure_checkpoint_dir, fresh_work_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Pairs whose hash, keys and counts are held by a task at a time: about 70 MB.
SLICE_PAIRS = 1 << 22
# Count vectors that one step of the tree adds up.
FAN_IN = 16
# Words whose ids a task remembers, about 100 MB.
WORDS = 1 << 19
# Texts that a task holds in encoded or aligned form at a time.
TEXTS = 256
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the
    letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Tokenizer:
    """``encode`` gives the ids of a text with a space before it; ``tokens`` has the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, tokens

    def packed(self, texts: list[str], kind: str) -> list[bytes]:
        """The ids of each text; none where they don't give back a space and the text."""
        return [self._pack(ids, f" {text}", kind) if text else b"" for text, ids in zip(texts, self.encode(texts))]

    def _pack(self, ids: list[int], covered: str, kind: str) -> bytes:
        whole = b"".join(map(self.tokens.__getitem__, ids)) == covered.encode()
        return array(np.dtype(kind).char, ids).tobytes() if whole else b""


class WordwiseTokenizer(Tokenizer):
    """For vocabularies in which no token goes on after a space: words are encoded once and remembered.

    A word here is a run of spaces with what follows up to the next space.  At most
    WORDS of them, or those of the texts at hand, are held.
    """

    words: dict[str, bytes] = {}

    def packed(self, texts: list[str], kind: str) -> list[bytes]:
        parts = [re.findall(" +[^ ]*", f" {text}") if text else [] for text in texts]
        new = set().union(*parts) - self.words.keys()
        if len(self.words) + len(new) > WORDS:
            self.words, new = {}, set().union(*parts)
        space = [len(self.tokens) - 1 - self.tokens[::-1].index(b" ")]  # alone, it is a piece and not the byte
        for word, ids in zip(new, self.encode([word[1:] for word in new])):
            self.words[word] = self._pack(ids if len(word) > 1 else space, word, kind)
        packed = [list(map(self.words.__getitem__, words)) for words in parts]
        return [b"".join(ids) if all(ids) else b"" for ids in packed]


def byte_level_tokenizer(definition: bytes) -> Tokenizer:
    """A byte-level BPE vocabulary in JSON, without its special tokens.

    Its merges must be in the order of their ids, so that ids serve as ranks.
    """
    model, letters = json.loads(definition)["model"], byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of this vocabulary are not in the order of their ids")
    special = {t["id"] for t in json.loads(definition)["added_tokens"]}
    ranks = {token: i for token, i in ranks.items() if i not in special}
    coder = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (1 + max(ranks.values()))
    for token, i in ranks.items():
        tokens[i] = token
    return Tokenizer(lambda texts: [coder.encode_ordinary(f" {text}") for text in texts], tokens)


def piece_tokenizer(model: bytes) -> Tokenizer:
    """A piece vocabulary with byte fallback, which puts a space before each text itself."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = list(map(coder.id_to_piece, range(coder.get_piece_size())))
    tokens = [bytes([int(piece[3:5], 16)]) if coder.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    wordwise = "▁" in pieces and not any("▁" in piece.lstrip("▁") for piece in pieces)
    return (WordwiseTokenizer if wordwise else Tokenizer)(lambda texts: coder.encode(texts, num_threads=1), tokens)


@dataclass
class Links:
    """All links of several texts in order, each ending where ``kind`` says: 1 first, 2 second, 3 both."""

    a: np.ndarray
    b: np.ndarray
    kind: np.ndarray
    first: np.ndarray  # position of each link's token in a
    second: np.ndarray  # and in b
    cuts: np.ndarray  # links before each text, and all of them

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.cuts])

    def keys(self) -> np.ndarray:
        return self.a[self.first].astype(np.int64) << 32 | self.b[self.second]


def id_kind(widths: tuple[np.ndarray, np.ndarray]) -> str:
    """How ids are packed: in two bytes each where both vocabularies allow it."""
    return "<u2" if max(map(len, widths)) <= 1 << 16 else "<u4"


def align(a_ids: list[bytes], b_ids: list[bytes], widths: tuple[np.ndarray, np.ndarray], kind: str) -> Links:
    """Link the tokens of texts whose ids are packed as ``kind``; both sides of a text cover the same bytes."""
    a, b = (np.frombuffer(b"".join(side), dtype=kind).astype(np.int64) for side in (a_ids, b_ids))
    ends_a, ends_b = np.cumsum(widths[0][a]), np.cumsum(widths[1][b])
    marks = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, dtype=np.uint8)
    marks[ends_a] = 1
    marks[ends_b] |= 2
    at = np.flatnonzero(marks)
    ends = marks[at]
    tokens = np.cumsum([len(ids) // np.dtype(kind).itemsize for ids in a_ids], dtype=np.int64)
    text_ends = np.concatenate([[0], ends_a])[tokens]
    cuts = np.concatenate([[0], np.searchsorted(at, text_ends, side="right")])
    in_a, in_b = ends & 1, ends >> 1
    return Links(a, b, ends, np.cumsum(in_a, dtype=np.int64) - in_a, np.cumsum(in_b, dtype=np.int64) - in_b, cuts)


def group_texts(links: Links, labels: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text: the ids of each group, first tokenizer first.

    ``labels`` has, for each tokenizer, every id followed by a comma, then every
    id followed by the sign that ends its half of a group.
    """
    closed = links.kind == 3
    group = np.cumsum(closed) - closed
    last_a, last_b = closed[links.kind & 1 == 1], closed[links.kind >> 1 == 1]
    of_a, of_b = group[links.kind & 1 == 1], group[links.kind >> 1 == 1]
    groups = int(closed.sum())
    before_b = np.concatenate([[0], np.cumsum(np.bincount(of_b, minlength=groups))])
    up_to_a = np.cumsum(np.bincount(of_a, minlength=groups))
    out = np.empty(len(of_a) + len(of_b), dtype=object)
    out[np.arange(len(of_a)) + before_b[of_a]] = labels[0][links.a + last_a * (len(labels[0]) // 2)]
    out[np.arange(len(of_b)) + up_to_a[of_b]] = labels[1][links.b + last_b * (len(labels[1]) // 2)]
    ends = np.cumsum(links.per_text(links.kind & 1) + links.per_text(links.kind >> 1))
    return ["".join(out[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def _labels(count: int, end: str) -> np.ndarray:
    return np.array([f"{i}{sign}" for sign in (",", end) for i in range(count)], dtype=object)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def _encode(df: DataFrame, text_col: str, files: tuple[bytes, bytes], keep: list[str], kind: str) -> DataFrame:
    """The columns to keep and the packed ids of both tokenizers; empty ids where a text isn't covered by both."""
    shared = df.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = byte_level_tokenizer(shared.value[0]), piece_tokenizer(shared.value[1])
        for batch in _small(batches):
            texts = [text or "" for text in batch.column(len(keep)).to_pylist()]
            packed = [own.packed(texts, kind) for own in both]
            sound = [bool(a and b) for a, b in zip(*packed)]
            sides = [pa.array([ids if ok else b"" for ids, ok in zip(side, sound)], pa.binary()) for side in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *sides], names=[*keep, "a_ids", "b_ids"])

    schema = T.StructType([*df.select(*keep).schema, T.StructField("a_ids", T.BinaryType()), T.StructField("b_ids", T.BinaryType())])
    return df.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def _aligned(batch: pa.RecordBatch, widths: tuple[np.ndarray, np.ndarray]) -> Links:
    return align(batch.column("a_ids").to_pylist(), batch.column("b_ids").to_pylist(), widths, id_kind(widths))


def _hashed_pairs(encoded: DataFrame, widths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """One row for each shard of the distinct linked id pairs: their perfect hash and the pairs in its order."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_aligned(part, widths).keys()) for part in _small(iter([batch]))]
            keys = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *found]))
            yield pa.RecordBatch.from_arrays([pa.array(shard_of(keys)), pa.array(keys)], names=["shard", "pair"])

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes, bits, keys = build_shard(rows["pair"].to_numpy())
        return pd.DataFrame({"shard": [key[0]], "n": [len(keys)], "sizes": [sizes], "bits": [bits], "pairs": [keys.astype("<i8").tobytes()]})

    distinct = encoded.select("a_ids", "b_ids").mapInArrow(pairs, "shard bigint, pair bigint").distinct()
    return distinct.groupBy("shard").applyInPandas(build, "shard bigint, n bigint, sizes array<bigint>, bits binary, pairs binary")


def _slices(hashed: DataFrame) -> list[DataFrame]:
    """Runs of neighbouring shards that hold at most SLICE_PAIRS pairs together, if one shard alone doesn't."""
    starts, held = [], SLICE_PAIRS
    for shard, n in sorted(hashed.select("shard", "n").collect()):
        if held + n > SLICE_PAIRS:
            starts.append(shard)
            held = 0
        held += n
    return [hashed.where((F.col("shard") >= low) & (F.col("shard") < high)) for low, high in zip(starts, [*starts[1:], 1 << 62])]


def _hash_rows(part: DataFrame) -> list[tuple[int, list[int], bytes, bytes]]:
    return [(r["shard"], r["sizes"], bytes(r["bits"]), bytes(r["pairs"])) for r in part.select("shard", "sizes", "bits", "pairs").collect()]


def tree_sum(vectors: DataFrame, parts: int) -> DataFrame:
    """Add up the packed vectors of each shard, at most FAN_IN in one place; ``vectors`` has (shard, part, counts)."""

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, dtype="<i8") for c in rows["counts"]], axis=0)
        return pd.DataFrame({"shard": [key[0]], "part": [key[1]], "counts": [total.tobytes()]})

    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = vectors.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("shard", "part").applyInPandas(add, vectors.schema)
    return vectors.select("shard", "counts")


def _counted(encoded: DataFrame, part: DataFrame, widths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The shards of a slice with how often each of their pairs is linked in the corpus."""
    context = encoded.sparkSession.sparkContext
    shared = context.broadcast(_hash_rows(part))
    tasks = min(encoded.rdd.getNumPartitions(), 4 * context.defaultParallelism)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = PerfectHash(shared.value)
        counts = np.zeros(len(table.keys) + 1, dtype="<i8")  # pairs of other slices go to the last place
        for batch in _small(batches):
            np.add.at(counts, table.index(_aligned(batch, widths).keys()), 1)
        task = TaskContext.get().partitionId()
        for shard, (start, end) in table.offsets.items():
            if counts[start:end].any():
                yield pa.RecordBatch.from_pylist([{"shard": shard, "part": task, "counts": counts[start:end].tobytes()}])

    vectors = encoded.select("a_ids", "b_ids").coalesce(max(1, tasks)).mapInArrow(count, "shard bigint, part bigint, counts binary")
    return part.join(tree_sum(vectors, tasks), "shard")


def _highest(counted: DataFrame, size: int) -> np.ndarray:
    """The highest count that each id of the second tokenizer has with any partner."""

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for pairs, counts in zip(rows["pairs"], rows["counts"]):
                b = np.frombuffer(pairs, dtype="<i8") & 0xFFFFFFFF
                yield pd.DataFrame({"b": b, "n": np.frombuffer(counts, dtype="<i8")}).groupby("b", as_index=False).max()

    out = np.zeros(size, dtype=np.int64)
    for b, n in counted.select("pairs", "counts").mapInPandas(highest, "b bigint, n bigint").groupBy("b").agg(F.max("n")).collect():
        out[b] = n
    return out


def _looked_up(encoded: DataFrame, keep: list[str], part: DataFrame, best: np.ndarray, widths: tuple[np.ndarray, np.ndarray], last: bool) -> DataFrame:
    """Add what the pairs of one slice say to n_best and count_sum; the last slice also brings the other results."""
    rows = part.select("shard", "sizes", "bits", "pairs", "counts").collect()
    shared = part.sparkSession.sparkContext.broadcast(
        ([(r["shard"], r["sizes"], bytes(r["bits"]), bytes(r["pairs"])) for r in rows], b"".join(bytes(r["counts"]) for r in rows))
    )
    names = [*keep, *MEASURES, "groups"] if last else encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PerfectHash(shared.value[0])
        counts = np.append(np.frombuffer(shared.value[1], dtype="<i8"), 0)
        labels = _labels(len(widths[0]), "|"), _labels(len(widths[1]), ";")
        for batch in _small(batches):
            links = _aligned(batch, widths)
            keys = links.keys()
            count = counts[table.index(keys)]
            new = {
                "n_best": batch.column("n_best").to_numpy() + links.per_text((count > 0) & (count == best[keys & 0xFFFFFFFF])),
                "count_sum": batch.column("count_sum").to_numpy() + links.per_text(count),
            }
            if last:
                new |= {
                    "n_a": links.per_text(links.kind & 1), "n_b": links.per_text(links.kind >> 1),
                    "n_groups": links.per_text(links.kind == 3), "n_links": np.diff(links.cuts), "groups": group_texts(links, labels),
                }
            yield pa.RecordBatch.from_arrays([pa.array(new[c]) if c in new else batch.column(c) for c in names], names=names)

    schema = T.StructType([*encoded.select(*keep).schema, *(T.StructField(c, T.LongType()) for c in MEASURES), T.StructField("groups", T.StringType())])
    return encoded.mapInArrow(run, schema if last else encoded.schema)


def align_tokenizers(df: DataFrame, byte_level: bytes, pieces: bytes, text_col: str = "text") -> DataFrame:
    """Align a byte-level BPE and a piece tokenizer on every whole text.

    ``byte_level`` and ``pieces`` are the contents of the vocabulary files.
    Each row keeps its other columns, except those named like a result, and gets

    * n_a, n_b: tokens of the text, with a space before it, by each tokenizer;
    * n_groups, groups: byte ranges that both tokenizers cut out, as a number and
      as their ids, ``a1,a2|b1;a3|b2,b3``;
    * n_links: pairs of tokens, one of each tokenizer, whose bytes overlap;
    * count_sum: over these links, how often the two ids are linked in all texts;
    * n_best: links whose count is the highest that the second id has, ties included.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by
    byte (such as a piece vocabulary that normalises), have zeros and no groups.
    Repeated rows count each time.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tokens = byte_level_tokenizer(byte_level).tokens, piece_tokenizer(pieces).tokens
    widths = tuple(np.array([len(t) for t in side], dtype=np.int64) for side in tokens)
    keep = [c for c in df.columns if c not in {text_col, "a_ids", "b_ids", "groups", *MEASURES}]
    folder = fresh_work_dir(spark, "alignment")

    def stored(part: DataFrame, name: str) -> DataFrame:
        part.write.parquet(f"{folder}/{name}")
        return spark.read.schema(part.schema).parquet(f"{folder}/{name}")

    encoded = stored(_encode(df, text_col, (byte_level, pieces), keep, id_kind(widths)), "ids")
    hashed = stored(_hashed_pairs(encoded, widths), "pairs")
    counted = [stored(_counted(encoded, part, widths), f"counts-{i}") for i, part in enumerate(_slices(hashed))]
    counted = counted or [hashed.withColumn("counts", F.col("pairs"))]  # no text has tokens
    best = np.zeros(len(widths[1]), dtype=np.int64)
    for part in counted:
        best = np.maximum(best, _highest(part, len(best)))
    result = encoded.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for i, part in enumerate(counted[:-1]):
        result = stored(_looked_up(result, keep, part, best, widths, last=False), f"sums-{i}")
    return _looked_up(result, keep, counted[-1], best, widths, last=True)


def document_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token groups, links and corpus-wide link counts of every document, with a digest of its groups.

    ``folder`` holds the vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    files = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    aligned = align_tokenizers(read_table(spark, data_dir, "documents").select("doc_id", "text"), *files)
    return aligned.select("doc_id", *MEASURES, F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
