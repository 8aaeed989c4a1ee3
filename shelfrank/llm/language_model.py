"""Class-based n-gram scoring of texts.

Word counts are taken over the whole training corpus, and every word of it is
put into a class by exchange clustering: each word moves to the class in which
the class bigrams explain the corpus best.  The start is made on one machine,
with the most frequent words and with groups of all others by their last
letters.  Then all words move one by one, in rounds over the whole corpus: the
tasks add up each word's neighbours by class and choose its class, and only the
table of class bigrams is gathered.  The probability of a token is that of its
class after the class before, times that of the word within its class.  A word
that the corpus lacks has no neighbours to learn from and takes the class of its
last letters.

What scoring needs from the corpus is a count and a class for each word.  For
the 200,000 most frequent words they travel to every task.  The rest are looked
up by one join of the tail tokens, so the vocabulary may grow with the corpus
without bound.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.text import read_table, text_of
from shelfrank.session import ensure_checkpoint_dir

HEAD_WORDS = 200_000
# Words that start with a class of their own choice, not that of their last letters.
CLUSTERED_WORDS = 500
ENDING_GROUPS = 64
CLASSES = 48
END = b""
COUNTED_AT_ONCE = 500_000
BLOCK_TOKENS = 2_000_000
ROUNDS = 4


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8").lower().split(), END]


def ending_group(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDING_GROUPS


def word_ids(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    held = np.empty(len(words), dtype=object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False).view(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of the one text column; words are counted in the task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
                    counts = Counter()
        yield flush()

    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> pa.Table:
    """Up to ``most`` of the most frequent words with their counts, in that order.

    A sort with a limit would send so many rows from every partition to one
    task.  Instead the words are counted by frequency class first, and only
    those above the class at which the limit falls are fetched.
    """
    frequency = F.floor(F.log2("n") * 64)
    room, lowest = most, None
    for row in counts.groupBy(frequency.alias("class")).count().orderBy(F.desc("class")).collect():
        room -= row["count"]
        if room < 0:
            break
        lowest = row["class"]
    found = counts.where(frequency >= lowest) if lowest is not None else counts.where("false")
    return found.toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """Class of each unit such that class bigrams explain the unit bigrams ``pairs`` well.

    The last unit, the end of a text, keeps a class of its own, the last one.
    """
    n = len(pairs)
    weight = pairs.sum(0) + pairs.sum(1)
    own = np.empty(n, dtype=np.int64)
    own[np.argsort(-weight[:-1], kind="stable")] = np.arange(n - 1) % (classes - 1)
    own[-1] = classes - 1

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    member = np.zeros((n, classes))
    member[np.arange(n), own] = 1
    between = member.T @ pairs @ member
    c = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for unit in range(n - 1):
            home, self_pair = own[unit], pairs[unit, unit]
            member[unit, home] = 0
            after, before = pairs[unit] @ member, pairs[:, unit] @ member
            between[home] -= after
            between[:, home] -= before
            between[home, home] -= self_pair
            rows, columns = between.sum(1), between.sum(0)
            row_gain = f(between + after[None, :]) - f(between)
            column_gain = f(between + before[:, None]) - f(between)
            both = f(between[c, c] + after + before + self_pair) - f(between[c, c])
            gain = row_gain.sum(1) - row_gain[c, c] + column_gain.sum(0) - column_gain[c, c] + both
            gain -= f(rows + after.sum() + self_pair) - f(rows) + f(columns + before.sum() + self_pair) - f(columns)
            best = int(gain[:-1].argmax())
            if gain[best] <= gain[home] + 1e-6:
                best = home
            moved += best != home
            own[unit] = best
            member[unit, best] = 1
            between[best] += after
            between[:, best] += before
            between[best, best] += self_pair
        if not moved:
            break
    return own


@dataclass
class ClassModel:
    """Counts of the training corpus and the classes made from them."""

    words: DataFrame  # (word_id, n, class) of every word
    head: pa.Table  # word, n, class
    total: int
    distinct: int
    ending_class: np.ndarray  # class of a word that the corpus lacks, by its ending group
    transition: np.ndarray  # log10 probability of a class after a class
    within: np.ndarray  # log10 of each class's tokens, words and one unseen word


def _unit_pairs(texts: DataFrame, head: pa.Table, units: int) -> np.ndarray:
    """Bigram counts of units over all texts; each text starts after an end."""
    shipped = texts.sparkSession.sparkContext.broadcast((head["word"].to_pylist(), head["unit"].to_pylist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_of = dict(zip(*shipped.value))
        totals = np.zeros(units * units, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = tokens(text.as_py())
                found = np.array(list(map(unit_of.get, words, repeat(-1))), dtype=np.int64)
                for i in np.flatnonzero(found < 0).tolist():
                    found[i] = CLUSTERED_WORDS + ending_group(words[i])
                before = np.concatenate([[units - 1], found[:-1]])
                pair, n = np.unique(before * units + found, return_counts=True)
                totals[pair] += n
        pair = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(totals[pair])], ["pair", "n"])

    counted = texts.mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(units * units)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(units, units)


def _packed(values: np.ndarray) -> bytes:
    """Numbers in few bytes: their bytes of equal weight lie together, since many are alike, and are compressed."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _blocks(texts: DataFrame, first: dict[bytes, int], ending_class: np.ndarray, parts: int) -> RDD:
    """The corpus as (key, (word ids, classes to start with, tokens as places among the ids)), dealt out by key.

    A block holds whole texts; the ids are sorted.  The shuffle's files serve every round.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            words = list(places)
            ids = word_ids(words)
            order = np.argsort(ids.view(np.uint64), kind="stable")
            rank = np.empty(len(order), dtype=np.int32)
            rank[order] = np.arange(len(order))
            start = np.array([first[w] if w in first else ending_class[ending_group(w)] for w in words], dtype=np.uint8)
            key = TaskContext.get().partitionId() + 7919 * made
            return pa.RecordBatch.from_pydict({
                "key": [key], "ids": [_packed(ids[order])], "start": [start[order].tobytes()], "tokens": [_packed(rank[np.concatenate(found)])],
            })

        made, size, found, places = 0, 0, [], defaultdict()
        places.default_factory = places.__len__
        for batch in batches:
            for text in batch.column(0):
                found.append(np.fromiter(map(places.__getitem__, tokens(text.as_py())), np.int32))
                size += len(found[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    made, size, found = made + 1, 0, []
                    places.clear()
        if found:
            yield block()

    blocks = texts.mapInArrow(run, "key bigint, ids binary, start binary, tokens binary")
    return blocks.rdd.map(lambda r: (r[0], (bytes(r[1]), bytes(r[2]), bytes(r[3])))).partitionBy(parts)


def _with_classes(items: Iterator) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(key, word ids, their classes, tokens) of each block; chosen classes come before the blocks."""
    chosen = defaultdict(list)
    for key, value in items:
        if len(value) == 2:
            chosen[key].append(value)
            continue
        ids, start, found = value
        classes = b"".join(c for _, c in sorted(chosen.pop(key))) if key in chosen else start
        yield key, _unpacked(ids, np.int64), np.frombuffer(classes, np.uint8), _unpacked(found, np.int32)


def _class_pairs(items: Iterator) -> Iterator[np.ndarray]:
    """Class bigram counts of a partition's blocks.  A block ends with the end of a text, which also stands before its first token."""
    total = np.zeros(CLASSES * CLASSES, dtype=np.int64)
    for _, _, classes, found in _with_classes(items):
        after = classes[found].astype(np.int64)
        total += np.bincount(np.roll(after, 1) * CLASSES + after, minlength=len(total))
    yield total


def _cuts(ids: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted word ids are cut into pieces for the tasks that choose, each of which has a range of all ids."""
    part = ((ids.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    return np.searchsorted(part, np.arange(parts + 1))


def _vocabularies(items: Iterator, parts: int) -> Iterator[tuple]:
    """The word ids of each block, in pieces for the tasks that choose."""
    for key, (packed, _, _) in items:
        ids = _unpacked(packed, np.int64)
        cuts = _cuts(ids, parts)
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            yield p, (key, _packed(ids[cuts[p] : cuts[p + 1]]))


def _neighbours(items: Iterator, parts: int) -> Iterator[tuple]:
    """Each word's counts by class of the next and of the previous token, in pieces for the tasks that choose.

    The words stand in the order of the block's ids, which those tasks have already.
    """
    for key, ids, classes, found in _with_classes(items):
        own = classes[found]
        cells = [np.unique(found.astype(np.int64) * CLASSES + beside, return_counts=True) for beside in (np.roll(own, -1), np.roll(own, 1))]
        cuts = _cuts(ids, parts)
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            a, b = cuts[p], cuts[p + 1]
            packed = []
            for cell, counted in cells:
                here = slice(*np.searchsorted(cell, [a * CLASSES, b * CLASSES]))
                row, column = np.divmod(cell[here] - a * CLASSES, CLASSES)
                packed += map(_packed, (np.bincount(row, minlength=b - a).astype(np.uint8), column.astype(np.uint8), counted[here].astype(np.uint32)))
            yield p, (key, classes[a:b].tobytes(), *packed)


def _best_classes(after: np.ndarray, before: np.ndarray, home: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class in which class bigrams explain each word's neighbours best, with the word itself taken out of its own class."""

    def fit_of(pairs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.log(pairs + 0.5) - np.log(rows + 0.5 * CLASSES)[..., None]

    gain = after @ fit_of(between, between.sum(1)).T + before @ fit_of(between.T, between.sum(0)).T
    n = after.sum(1)
    rest_after, rest_before = np.maximum(between[home] - after, 0), np.maximum(between.T[home] - before, 0)
    at_home = (after * fit_of(rest_after, np.maximum(between.sum(1)[home] - n, 0))).sum(1)
    at_home += (before * fit_of(rest_before, np.maximum(between.sum(0)[home] - n, 0))).sum(1)
    gain[np.arange(len(home)), home] = at_home + 1e-6
    best = gain[:, :-1].argmax(1)
    return np.where(home == CLASSES - 1, home, best).astype(np.uint8)


def _choose(items: Iterator, between: np.ndarray | None) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """(pieces, word ids, counts, classes) of each part of the vocabulary; without ``between`` no word moves."""
    parts, ids_of = defaultdict(list), {}
    for part, piece in items:
        if len(piece) == 2:
            ids_of[part, piece[0]] = piece[1]
        else:
            parts[part].append(piece)
    for part, pieces in parts.items():
        ids, place = np.unique(np.concatenate([_unpacked(ids_of.pop((part, p[0])), np.int64) for p in pieces]), return_inverse=True)
        home, sides = np.zeros(len(ids), dtype=np.int64), np.zeros((2, len(ids), CLASSES))
        at = 0
        for piece in pieces:
            own = place[at : at + len(piece[1])]
            at += len(own)
            home[own] = np.frombuffer(piece[1], np.uint8)
            for side, (cells, column, n) in zip(sides, (piece[2:5], piece[5:8])):
                side[np.repeat(own, _unpacked(cells, np.uint8)), _unpacked(column, np.uint8)] += _unpacked(n, np.uint32)
        best = home.astype(np.uint8)
        for a in range(0, len(ids) if between is not None else 0, 10_000):
            best[a : a + 10_000] = _best_classes(*sides[:, a : a + 10_000], home[a : a + 10_000], between)
        at = np.cumsum([0, *(len(p[1]) for p in pieces)])
        yield [(p[0], (part, best[place[a:b]].tobytes())) for p, a, b in zip(pieces, at, at[1:])], ids, sides[0].sum(1).astype(np.int64), best


def _likelihood(between: np.ndarray) -> float:
    """What the classes add to the log likelihood of the corpus."""

    def f(x: np.ndarray) -> float:
        return float((x * np.log(np.maximum(x, 1))).sum())

    return f(between) - f(between.sum(0)) - f(between.sum(1))


def exchange_all(texts: DataFrame, first: dict[bytes, int], ending_class: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """(word_id, n, class) of every word of the corpus, and the class bigram counts."""
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(texts, first, ending_class, parts)
    parts = blocks.getNumPartitions()
    # The ids are the larger part of what the tasks that choose need, and never change: they are sent once for all rounds.
    vocabularies = blocks.mapPartitions(lambda items: _vocabularies(items, parts)).partitionBy(parts, int)

    def pairs_of(state: RDD) -> np.ndarray:
        return state.mapPartitions(_class_pairs).treeReduce(np.add).reshape(CLASSES, CLASSES).astype(float)

    state, between, words = blocks, pairs_of(blocks), None
    for _ in range(ROUNDS):
        gathered = state.mapPartitions(lambda items: _neighbours(items, parts)).partitionBy(parts, int).union(vocabularies)
        chosen = gathered.mapPartitions(lambda items, b=between: (c for found in _choose(items, b) for c in found[0])).partitionBy(parts)
        moved = chosen.union(blocks)
        after = pairs_of(moved)
        better = _likelihood(after) > _likelihood(between)
        if better or words is None:
            words = gathered.mapPartitions(lambda items, b=between if better else None: (tuple(x.tobytes() for x in found[1:]) for found in _choose(items, b)))
        if not better:
            break
        state, between = moved, after

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n, classes in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(ids, np.int64)), pa.array(np.frombuffer(n, np.int64)), pa.array(np.frombuffer(classes, np.uint8).astype(np.int32))],
                    ["word_id", "n", "class"],
                )

    packed = spark.createDataFrame(words, "ids binary, n binary, classes binary")
    return packed.mapInArrow(rows, "word_id bigint, n bigint, class int").checkpoint(), between


def fit(df: DataFrame, text_col: str = "text") -> ClassModel:
    """Count, cluster and smooth over all rows of the training texts; null texts count as empty."""
    ensure_checkpoint_dir(df.sparkSession)
    texts = df.select(text_of(text_col).alias("text"))
    counts = word_counts(texts).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    head = frequent_words(counts.where(F.col("word") != END), HEAD_WORDS)
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words, numbers = [*head["word"].to_pylist(), END], [*head["n"].to_pylist(), ends]
    units = CLUSTERED_WORDS + ENDING_GROUPS + 1
    unit = [i if i < CLUSTERED_WORDS else CLUSTERED_WORDS + ending_group(w) for i, w in enumerate(words[:-1])]
    pairs = _unit_pairs(texts, pa.table({"word": pa.array(words, pa.binary()), "unit": pa.array([*unit, units - 1], pa.int64())}), units)
    own = exchange_classes(pairs, CLASSES)
    ending_class = own[CLUSTERED_WORDS:-1]
    first = {w: int(own[i]) for i, w in enumerate(words[:-1][:CLUSTERED_WORDS])} | {END: CLASSES - 1}
    classed, between = exchange_all(texts, first, ending_class)
    ids = word_ids(words)
    of_head = classed.join(F.broadcast(df.sparkSession.createDataFrame(pa.table({"word_id": ids}))), "word_id").select("word_id", "class").toArrow()
    class_of = dict(zip(of_head["word_id"].to_pylist(), of_head["class"].to_pylist()))
    sizes = np.zeros(CLASSES)
    for row in classed.groupBy("class").agg((F.sum("n") + F.count(F.lit(1))).alias("size")).collect():
        sizes[row["class"]] = row["size"]
    between = between + 0.5
    return ClassModel(
        words=classed, total=total, distinct=distinct, ending_class=ending_class,
        head=pa.table({"word": pa.array(words, pa.binary()), "n": pa.array(numbers, pa.int64()), "class": [class_of.get(i, CLASSES - 1) for i in ids.tolist()]}),
        transition=np.log10(between / between.sum(1, keepdims=True)), within=np.log10(sizes + 1),
    )


def score(df: DataFrame, model: ClassModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with n_tokens, n_known, base_score and score of each whole text.

    base_score is the log10 probability under word counts alone, with one added
    to each; score is that of the class model.  A null or empty text is one
    token, its end.  Every row stays.
    """
    words, numbers, classes = (model.head[c].to_pylist() for c in ("word", "n", "class"))
    shipped = df.sparkSession.sparkContext.broadcast((words, np.log10(np.array(numbers) + 1.0), np.array(numbers) > 0, np.array(classes, dtype=np.uint8)))
    ending_class, transition, within = model.ending_class, model.transition, model.within

    @F.pandas_udf("n_tokens bigint, n_known bigint, counted double, steps binary, rest array<bigint>, places array<int>")
    def known(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        head, logs, seen, classes = shipped.value
        place = dict(zip(head, range(len(head))))
        logs, seen, classes = np.append(logs, 0.0), np.append(seen, False), np.append(classes, np.uint8(0))
        for texts in batches:
            rows = []
            for text in texts:
                own = tokens(text)
                at = np.array(list(map(place.get, own, repeat(-1))), dtype=np.int64)
                steps, missing = classes[at], np.flatnonzero(at < 0)
                rest = [own[i] for i in missing.tolist()]
                steps[missing] = [ending_class[ending_group(w)] for w in rest]
                rows.append((len(own), int(seen[at].sum()), logs[at].sum(), steps.tobytes(), word_ids(rest), missing.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "counted", "steps", "rest", "places"])

    @F.pandas_udf("double")
    def by_class(steps: pd.Series, places: pd.Series, found: pd.Series) -> pd.Series:
        sums = []
        for own, at, learnt in zip(steps, places, found):
            own = np.frombuffer(own, np.uint8).copy()
            if at is not None:
                own[at] = learnt
            sums.append(transition[np.concatenate([[CLASSES - 1], own[:-1]]), own].sum() - within[own].sum())
        return pd.Series(sums, dtype=float)

    held = "row of the scored text"
    partly = (
        df.select(F.struct(*keep).alias(held), known(text_of(text_col)).alias("k")).select(held, "k.*")
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    looked_up = (
        partly.select("row", F.explode(F.arrays_zip("rest", "places")).alias("r")).select("row", F.col("r.rest").alias("word_id"), "r.places")
        .join(model.words, "word_id").groupBy("row").agg(
            F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted"),
            F.collect_list(F.struct("places", "class")).alias("learnt"),
        )
    )
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return partly.drop("rest", "places").join(looked_up, "row", "left").select(
        f"`{held}`.*", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (counted - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (counted + by_class("steps", "learnt.places", "learnt.class")).alias("score"),
    )


def remainder(id_col: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model that one seventh of them didn't train."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", remainder("doc_id", 7) == 2)
    model = fit(documents.where("NOT held_out"))
    scored = score(documents, model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")
