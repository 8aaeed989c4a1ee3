"""N-gram Jaccard join: documents whose five-word shingles overlap by 0.8 or more.

1. Every text gets a MinHash signature, cut into bands; band and row counts
   follow from the recall wanted at the threshold.  Equal texts share one
   identifier from here on and are never compared.
2. Texts that share a band key are joined to the smallest text of that key, not
   to each other, and the connected components are the candidate groups.
3. Within a group all pairs are verified on their full shingle sets.  The work
   is cut into tiles: blocks of bounded size meet block by block, and blocks
   whose set sizes exclude the threshold never meet.  A tile returns one row
   for each text, with its number of links and its group inside the tile, so no
   pair is ever written, however many copies a text has.
4. Components over the tiles' groups give the final classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components, linked_classes
from shelfrank.llm.shingles import BandHasher, choose_bands, shingle_set
from shelfrank.llm.text import read_table, small_side, text_of
from shelfrank.session import ensure_checkpoint_dir

THRESHOLD = 0.8
RECALL = 0.999
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 20
# Candidate texts are sent to every task up to this many (eight bytes each); beyond it texts are shuffled to them.
BROADCAST_IDS = 4_000_000
TILE = ["component", "size_class", "next", "i", "j"]


def text_id(text: Column) -> Column:
    """Identifier of a text by its content: equal texts, equal identifiers.

    At 64 bits one false match is expected among some six billion different texts.
    """
    return F.xxhash64(text)


def _sketches(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(text_id, copies, first_id, n_shingles, bands) for every different text that has words."""
    bands, rows = choose_bands(threshold, recall)

    @F.pandas_udf("n_shingles int, bands array<bigint>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = BandHasher(bands, rows)
        for batch in batches:
            sets = [shingle_set(text) for text in batch]
            yield pd.DataFrame({"n_shingles": [len(s) for s in sets], "bands": [hasher(s) for s in sets]})

    return (
        texts.select("text_id", "id", sketch("text").alias("sketch"))
        .groupBy("text_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.first("sketch").alias("sketch"))
        .select("text_id", "copies", "first_id", "sketch.*")
        .where("n_shingles > 0")
        .checkpoint()
    )


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """(text_id, component) for texts that share a band key with another text."""
    keys = sketches.select("text_id", F.explode("bands").alias("band"))
    leaders = (
        keys.groupBy("band").agg(F.min("text_id").alias("leader"), F.max("text_id").alias("last"))
        .where("leader < last").select("band", "leader").checkpoint()
    )
    edges = keys.join(leaders, "band").where("text_id <> leader").select("text_id", "leader")
    return connected_components(edges, "text_id", "leader").withColumnRenamed("node", "text_id")


def _tiles(groups: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """One row for each text and tile it takes part in, with its side of the tile.

    Two sets can only reach the threshold if their sizes are in one size class
    or in neighbouring ones.  Groups that fit one block are one tile.
    """
    members = groups.join(sketches.select("text_id", "copies", "n_shingles"), "text_id").checkpoint()
    whole = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total")).checkpoint()
    step = float(np.log(1 / threshold)) + 1e-9
    small = (F.col("n") <= BLOCK_TEXTS) & (F.col("total") <= BLOCK_SHINGLES)
    classed = members.join(whole, "component").withColumn(
        "size_class", F.when(small, 0).otherwise(F.floor(F.log("n_shingles") / step)).cast("int")
    ).drop("n", "total")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    counts = (
        classed.groupBy("component", "size_class").agg(blocks.alias("blocks"))
        .groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("size_class", "blocks"))).alias("blocks"))
        .checkpoint()
    )
    placed = classed.join(counts, "component")

    def of(shift: int) -> Column:
        return F.coalesce(F.try_element_at("blocks", F.col("size_class") + shift), F.lit(0))

    placed = placed.withColumns({"own": of(0), "above": of(1), "below": of(-1)})
    block = F.pmod(F.xxhash64("text_id", F.lit("block")), F.col("own")).cast("int")

    def tile(size_class: Column, onward: bool, i: Column, j: Column, side: Column) -> Column:
        return F.struct(
            size_class.cast("int").alias("size_class"), F.lit(onward).alias("next"), i.cast("int").alias("i"),
            j.cast("int").alias("j"), side.cast("int").alias("side"),
        )

    def numbers(n: str) -> Column:
        return F.filter(F.sequence(F.lit(0), F.col(n)), lambda x: x < F.col(n))

    c, b = F.col("size_class"), F.col("block")
    places = F.concat(
        F.transform(numbers("own"), lambda x: tile(c, False, F.least(b, x), F.greatest(b, x), F.when(x == b, 0).when(b < x, 1).otherwise(2))),
        F.transform(numbers("above"), lambda x: tile(c, True, b, x, F.lit(1))),
        F.transform(numbers("below"), lambda x: tile(c - 1, True, x, b, F.lit(2))),
    )
    return placed.withColumn("block", block).select("text_id", "component", "copies", F.inline(places))


def link_sets(sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(links, group) of each set: linked copies, and the smallest position reachable by links.

    Side 0 marks texts that are compared with each other in this tile; side 1
    is otherwise compared with side 2 only.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.float64)
    owners = np.repeat(np.arange(n), sizes.astype(np.int64))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    place = np.full(len(count), -1, dtype=np.int64)
    place[shared] = np.arange(len(shared))
    column = place[column]
    owners, column = owners[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    common = np.zeros((n, n))
    for at in range(0, len(shared), 4096):
        low, high = np.searchsorted(column, [at, at + 4096])
        present = np.zeros((n, min(4096, len(shared) - at)), dtype=np.float32)
        present[owners[low:high], column[low:high] - at] = 1
        common += present @ present.T
    similar = common / (sizes[:, None] + sizes[None, :] - common) >= threshold
    similar &= (side[:, None] == 0) & (side[None, :] == 0) | (side[:, None] + side[None, :] == 3)
    np.fill_diagonal(similar, False)
    group = np.arange(n)
    while True:
        lower = np.minimum(group, np.where(similar, group[None, :], n).min(axis=1))
        if np.array_equal(lower, group):
            return similar @ copies, group
        group = lower


def _verify(tiles: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(text_id, links, leader) of each text in each tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            offsets = members.offsets.to_numpy()
            ids, sides, copies, words = (members.values.field(i) for i in range(4))
            for low, high in zip(offsets[:-1], offsets[1:]):
                part = slice(low, high)
                own = ids.to_numpy()[part]
                sets = [shingle_set(text.as_py()) for text in words.slice(low, high - low)]
                links, group = link_sets(sets, sides.to_numpy()[part], copies.to_numpy()[part], threshold)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(links), pa.array(own[group])], ["text_id", "links", "leader"])

    grouped = (
        tiles.join(texts, "text_id")
        .groupBy(*TILE).agg(F.collect_list(F.struct("text_id", "side", "copies", "text")).alias("members"))
        .where(F.size("members") > 1).select("members")
    )
    return grouped.mapInArrow(run, "text_id bigint, links bigint, leader bigint")


def near_duplicate_classes(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """One row for each different text that has words.

    Columns: text_id; copies, the rows with this text; links, the rows with
    another text at or above the threshold; class, shared by all texts joined
    by links; class_id, the smallest id in the class; first_id, the smallest id
    with this text.  Null texts count as empty; texts without words have no row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    texts = df.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).withColumn("text_id", text_id(F.col("text")))
    sketches = _sketches(texts, threshold, recall)
    groups = _candidate_groups(sketches)
    wanted = small_side(groups.select("text_id"), BROADCAST_IDS)
    bodies = texts.join(wanted, "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text"))
    verified = _verify(_tiles(groups, sketches, threshold), bodies, threshold).where("links > 0").checkpoint()
    table = linked_classes(sketches.withColumnRenamed("text_id", "item"), verified.withColumnRenamed("text_id", "item"))
    return table.withColumnRenamed("item", "text_id")


def keep_one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input without near-duplicates: of each class one row stays, the one with the smallest id.

    Rows without words all stay.  Of rows that repeat both id and text one stays.
    """
    classes = near_duplicate_classes(df, id_col, text_col)
    key, held = text_id(text_of(text_col)), "text kept of its class"
    kept = (
        classes.groupBy("class").agg(F.min_by("text_id", F.struct(F.col("first_id").isNull(), "first_id", "text_id")).alias(held))
        .select(held).join(classes.select(F.col("text_id").alias(held), "first_id", "copies"), held)
    )
    ids = df.select(key.alias(held), F.col(id_col).alias("first_id"))
    repeated = (
        ids.join(kept.where("copies > 1").select(held, "first_id"), [held])
        .where(ids["first_id"].eqNullSafe(kept["first_id"])).groupBy(held).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    )
    marked = kept.join(repeated, held, "left").select(held, F.col("first_id").alias("id kept of its class"), F.col("rows").isNotNull().alias("repeated row")).checkpoint()

    def rows_of(chosen: DataFrame) -> DataFrame:
        return df.join(small_side(chosen), (key == F.col(f"`{held}`")) & F.col(id_col).eqNullSafe(F.col("`id kept of its class`")))

    columns = [df[c] for c in df.columns]
    single = rows_of(marked.where("NOT `repeated row`")).select(*columns)
    twice = rows_of(marked.where("`repeated row`")).dropDuplicates([held]).select(*columns)
    wordless = df.where(~text_of(text_col).rlike(r"[^\x20\x09-\x0D]"))
    return single.unionByName(twice).unionByName(wordless)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document; documents without words stand alone."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    classes = near_duplicate_classes(documents)
    return (
        documents.select("doc_id", text_id(text_of("text")).alias("text_id")).join(classes, "text_id", "left")
        .select(
            "doc_id",
            F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )
