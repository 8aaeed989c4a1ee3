"""Byte-level BPE encoding and decoding.

The encoder does not replay merges.  It walks a piece of text from left to
right, takes the longest vocabulary token at each position and steps back to a
shorter one where two neighbours could not stand side by side after merging.
Whether a pair of tokens may be neighbours is worked out once by merging the
bytes of the pair and is remembered.  A sequence whose neighbours are all
compatible is the sequence that merging would give, and every prefix of a
piece has only one, so a position that led nowhere is never tried again and
the work is linear in the length of the text.

Token ids are stored packed, as little-endian unsigned 32-bit integers: four
bytes a token and directly usable as a training shard.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.text import read_table, text_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Remembered pieces and pairs are forgotten together beyond this many, which
# keeps a Python worker's memory bounded whatever the corpus holds.
REMEMBERED = 1 << 18
# Texts whose tokens leave a Python worker together; it never holds those of a whole batch.
TEXTS_AT_ONCE = 256
# Texts above this many characters are split lazily instead of into one list.
LONG_TEXT = 1 << 22


def read_ranks(path: str) -> bytes:
    """The rank file as it is: one line with a base64 token and its id each."""
    with open(path, "rb") as file:
        return file.read()


def tokens_by_id(rank_file: bytes) -> dict[int, bytes]:
    """The bytes that each token id stands for; all that decoding needs."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in pairs}


def decode(packed: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


class _Pieces(dict):
    """Packed token ids by piece of text, filled on demand."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = array("I", self.encode(piece.encode("utf-8"))).tobytes()
        if len(piece) < 100:
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes and decodes one text at a time with a fixed vocabulary.

    It remembers at most REMEMBERED pieces, of under 100 characters each, and as many token pairs.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.tokens = tokens_by_id(rank_file)
        self.ids = {token: rank for rank, token in self.tokens.items()}
        self.split = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.longest_token = max(map(len, self.ids))
        self.neighbours: dict[int, bool] = {}
        self.shorter: dict[bytes, bytes | None] = {}
        self.pieces = _Pieces(self.encode_piece)

    def forget(self) -> None:
        """Drop remembered text, so that an idle worker holds little more than the vocabulary.

        Which tokens may be neighbours is small and the dearest to work out, so it stays.
        """
        self.pieces.clear()

    def merge(self, piece: bytes) -> list[bytes]:
        """Plain merging, lowest rank first; used on the few bytes of a token pair."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranked = [(self.ids.get(a + b, len(self.ids)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == len(self.ids):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens back."""
        pair = self.ids[left] << 32 | self.ids[right]
        fits = self.neighbours.get(pair)
        if fits is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            fits = self.neighbours[pair] = self.merge(left + right) == [left, right]
        return fits

    def next_shorter(self, token: bytes) -> bytes | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.shorter:
            prefixes = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[token] = next((p for p in prefixes if p in self.ids), None)
        return self.shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        text, width = piece.decode("latin-1"), self.longest_token
        taken: list[bytes] = []
        dead = bytearray(len(text) + 1)
        at, last = 0, None
        while at < len(text):
            token = next(self.automaton.iter_long(text[at : at + width]))[1]
            while True:
                if token is None:  # nothing fits here: give up this position and shorten the token before it
                    dead[at] = 1
                    token = taken.pop()
                    at -= len(token)
                    last = taken[-1] if taken else None
                elif not dead[at + len(token)] and (last is None or self.compatible(last, token)):
                    break
                token = self.next_shorter(token)
            taken.append(token)
            at += len(token)
            last = token
        return [self.ids[token] for token in taken]

    def encode(self, text: str) -> bytes:
        if len(text) > LONG_TEXT:
            pieces = (found.group() for found in self.split.finditer(text))
        else:
            pieces = self.split.findall(text)
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, packed: bytes) -> bytes:
        return decode(packed, self.tokens)


_codecs: dict[str, BytePairCodec] = {}


def _codec(key: str, rank_file, pattern: str) -> BytePairCodec:
    """One codec for each worker process and vocabulary."""
    if key not in _codecs:
        _codecs[key] = BytePairCodec(rank_file.value, pattern)
    return _codecs[key]


def _shipped(spark: SparkSession, rank_path: str, pattern: str):
    """The vocabulary (under a megabyte) as a broadcast; executors need no copy of the file."""
    ranks = read_ranks(rank_path)
    return hashlib.sha256(ranks + pattern.encode()).hexdigest(), spark.sparkContext.broadcast(ranks)


def _encoded(codec: BytePairCodec, texts: pa.Array, decode: bool) -> Iterator[pa.Array]:
    """Packed ids and decoded bytes of a batch of texts, a few texts at a time."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        ids = [codec.encode(text) for text in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]
        decoded = [codec.decode(packed) if decode else None for packed in ids]
        yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])


def encode_texts(
    df: DataFrame,
    rank_path: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
    count_col: str = "n_tokens",
    pattern: str = SPLIT_PATTERN,
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the packed token ids of each whole text and their number.

    With ``decoded_col``, the ids are decoded again at once, by the same worker,
    and the bytes are added under that name: a check of the round trip.

    A null text counts as empty and has no tokens.  Input columns that are
    named like an output column are replaced; all others, and every row, stay.
    """
    key, ranks = _shipped(df.sparkSession, rank_path, pattern)

    @F.arrow_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(key, ranks, pattern)
        for texts in batches:
            yield from _encoded(codec, texts, decoded_col is not None)
        codec.forget()

    columns = [c for c in df.columns if c not in {ids_col, count_col, decoded_col}]
    encoded = df.withColumn("_encoded", encode(text_of(text_col))).select(
        *columns, F.col("_encoded.ids").alias(ids_col), (F.octet_length("_encoded.ids") / 4).cast("bigint").alias(count_col), F.col("_encoded.decoded").alias("_decoded")
    )
    return encoded.withColumnRenamed("_decoded", decoded_col) if decoded_col else encoded.drop("_decoded")


def decode_tokens(
    df: DataFrame,
    rank_path: str,
    ids_col: str = "token_ids",
    out_col: str = "decoded",
) -> DataFrame:
    """Add the bytes that the packed token ids stand for; null ids give empty bytes."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = tokens_by_id(ranks.value)
        for packed in batches:
            yield pd.Series([decode(ids, tokens) for ids in packed], dtype=object)

    return df.withColumn(out_col, decoded(F.coalesce(F.col(ids_col), F.lit(b""))))


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_digests(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    path = rank_path or vocabulary_path()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, path, decoded_col="decoded").select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
