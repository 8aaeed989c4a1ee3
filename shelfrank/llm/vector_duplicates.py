"""Near-duplicate vectors by a range join of cells around pivots.

Unit vectors whose cosine is at least c are no further apart than sqrt(2 - 2c).

* Pivots cut the space into cells.  A vector belongs to the cell of its nearest
  pivot and visits each earlier cell whose border is within that range, so a
  pair in range meets in exactly one cell.
* The vectors of a cell meet in tiles of bounded size.  Half of the dimensions
  and the length of the rest bound a cosine from above; only pairs that this
  bound lets through are verified with the exact cosine of the full vectors.

Tiles return one row for each vector, not pairs, and equal vectors are one item
with a count from the start.  On vectors without any structure the cells prune
little; the work then nears that of comparing all tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.components import linked_classes
from shelfrank.llm.text import read_table
from shelfrank.session import ensure_checkpoint_dir

SIMILARITY = 0.9
TILE_VECTORS = 65536
MOST_PIVOTS = 4096
# So many pieces at least, for small tables to use several tasks.
FEWEST_PIECES = 6
# Rounding allowance on bounds that only propose pairs, in single precision; the cosine itself has none.
SLACK = 1e-5


def rotation(dimensions: int, seed: int = 42) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))[0]


def unit_rows(packed: list[bytes], dimensions: int) -> np.ndarray:
    """Vectors packed as 32-bit floats, scaled to length one in double precision."""
    rows = np.frombuffer(b"".join(packed), dtype="<f4").astype(np.float64).reshape(-1, dimensions)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(rows: np.ndarray, pivots: np.ndarray, reach: float) -> np.ndarray:
    """A mask of the cells that each unit vector takes part in; the last of them is its home."""
    cosine = rows @ pivots.T
    home = cosine.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots[home] @ pivots.T, 0))
    near = cosine[np.arange(len(rows)), home][:, None] - cosine <= apart * reach + SLACK
    return near & (np.arange(len(pivots)) <= home[:, None])


def _cells(items: DataFrame, dimensions: int, pivots: np.ndarray, reach: float) -> DataFrame:
    """(item, copies, vector, cell, home) for each cell a vector belongs to or visits."""

    @F.pandas_udf("array<int>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            out = []
            for at in range(0, len(packed), 256):
                out += [np.flatnonzero(row) for row in cells_of(unit_rows(list(packed[at : at + 256]), dimensions), pivots, reach)]
            yield pd.Series(out, dtype=object)

    placed = items.withColumn("cells", place("vector")).select("item", "copies", "vector", F.explode("cells").alias("cell"), F.array_max("cells").alias("last"))
    return placed.withColumn("home", F.col("cell") == F.col("last")).drop("last")


def _tiles(cells: DataFrame, size: int) -> DataFrame:
    """Each row once for every tile (i, j) of its cell: home vectors meet each other and the visitors."""

    def pieces(rows: Column) -> Column:
        return F.ceil(F.count_if(rows) / size).cast("int")

    counts = cells.groupBy("cell").agg(pieces(F.col("home")).alias("homes"), pieces(~F.col("home")).alias("guests"))
    homes, spread = F.col("homes"), F.xxhash64("item", F.lit("tile"))
    own = F.pmod(spread, F.when(F.col("home"), homes).otherwise(F.col("guests"))).cast("int")

    def tile(i: Column, j: Column, first: bool) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), F.lit(first).alias("first"))

    as_first = F.transform(F.sequence(own, homes + F.col("guests") - 1), lambda x: tile(own, x, True))
    as_second = F.transform(F.filter(F.sequence(F.lit(0), homes), lambda x: x < own), lambda x: tile(x, own, False))
    as_guest = F.transform(F.filter(F.sequence(F.lit(0), homes), lambda x: x < homes), lambda x: tile(x, homes + own, False))
    both = F.when(F.col("home"), F.concat(as_first, as_second)).otherwise(as_guest)
    return cells.join(counts, "cell").select("cell", "item", "copies", "vector", F.inline(both))


def bounding_rows(rows: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Half of the turned dimensions and the length of the rest: products of such rows are no less than the cosine."""
    turned = rows @ turn
    half = (rows.shape[1] + 1) // 2
    return np.column_stack([turned[:, :half], np.linalg.norm(turned[:, half:], axis=1)]).astype(np.float32)


def linked_pairs(x: np.ndarray, y: np.ndarray | None, turn: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in x, in y) of the pairs with at least this cosine, some at a time; without y each pair within x once."""
    bound_x = bounding_rows(x, turn)
    bound_y = bound_x if y is None else bounding_rows(y, turn)
    other = x if y is None else y
    for a in range(0, len(x), 512):
        for b in range(a if y is None else 0, len(other), 2048):
            near = np.flatnonzero(bound_x[a : a + 512] @ bound_y[b : b + 2048].T >= similarity - SLACK)
            for at in range(0, len(near), 1 << 16):
                i, j = np.divmod(near[at : at + (1 << 16)], len(bound_y[b : b + 2048]))
                i, j = i + a, j + b
                if y is None:
                    i, j = i[i < j], j[i < j]
                linked = np.einsum("ij,ij->i", x[i], other[j]) >= similarity
                if linked.any():
                    yield i[linked], j[linked]


def joined_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, named by their first member, after those of each pair (a, b) have become one."""
    while True:
        apart = group[a] != group[b]
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        lead = np.arange(len(group))
        np.minimum.at(lead, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while not np.array_equal(lead, lead[lead]):
            lead = lead[lead]
        group = lead[group]


def _links(tiles: DataFrame, dimensions: int, turn: np.ndarray, similarity: float, tasks: int) -> DataFrame:
    """(item, links, leader) for each vector and tile in which it has links."""

    def run(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("first", ascending=False, kind="stable")
        items, copies, start = tile["item"].to_numpy(), tile["copies"].to_numpy(), int(tile["first"].sum())
        rows = unit_rows(list(tile["vector"]), dimensions)
        within = key[1] == key[2]
        links, group, shift = np.zeros(len(items), dtype=np.int64), np.arange(len(items)), 0 if within else start
        for i, j in linked_pairs(rows[:start], None if within else rows[start:], turn, similarity):
            j = j + shift
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            group = joined_groups(group, i, j)
        found = links > 0
        return pd.DataFrame({"item": items[found], "links": links[found], "leader": items[group[found]]})

    # A stated number of partitions: few bytes are much work here, and would be put into few tasks.
    dealt = tiles.repartition(tasks, "cell", "i", "j")
    return dealt.groupBy("cell", "i", "j").applyInPandas(run, "item bigint, links bigint, leader bigint")


def vector_classes(df: DataFrame, id_col: str, vector_col: str, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each input row: id_col, n_links, component_id and kept.

    n_links counts other rows whose cosine is at least ``similarity``, equal
    vectors included; component_id is the smallest id reachable by links.
    Vectors that are null, zero, of another length than most, or that hold null
    or non-finite components link with nothing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = F.col("values")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("values")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    common = rows.where("sound").groupBy(F.size("values").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    dimensions = common["n"] if common else 1
    item = F.when(F.col("sound") & (F.size("values") == dimensions), F.xxhash64("values")).alias("item")
    keyed = rows.select("id", "values", item)

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.asarray(v, dtype="<f4").tobytes() for v in batch], dtype=object)

    items = (
        keyed.where("item IS NOT NULL").groupBy("item")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.first("values").alias("values"))
        .withColumn("vector", pack("values")).drop("values").checkpoint()
    )
    n = items.count()
    size = min(TILE_VECTORS, 1 + n // FEWEST_PIECES)
    pieces = 1 + n // size
    if n:
        sample = [bytes(r[0]) for r in items.orderBy(F.xxhash64("item")).limit(min(MOST_PIVOTS, pieces)).select("vector").collect()]
        cells = _cells(items, dimensions, unit_rows(sample, dimensions), float(np.sqrt(2 - 2 * similarity)))
        links = _links(_tiles(cells, size), dimensions, rotation(dimensions), similarity, pieces * (pieces + 1)).checkpoint()
    else:
        links = items.select("item", F.col("copies").alias("links"), F.col("item").alias("leader"))
    classes = linked_classes(items, links)
    return (
        keyed.select("id", "item").join(classes, "item", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return vector_classes(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
