"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words.  A document's expected number of copies is
its source's target over the source's size.  The whole part is certain.  For
the rest, documents are ranked by random odds divided by their inclusion odds,
and the lowest ranks are taken until the source's remaining words are filled: a
sample of fixed size with unequal probabilities.

Where a source fills up is found from sums over 65,536 ranges of the rank, so
no source, however large, is ever sorted in one task.  A document too long for
the words left is skipped, and the sums are repeated over all later documents
that still fit, until the source is full or none fits.  What is decided is one
small row for each source; documents only look it up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.text import read_table, small_side, text_of, word_count
from shelfrank.operators.numbering import number_rows
from shelfrank.session import ensure_checkpoint_dir

RANGES = 1 << 16
# Documents considered one by one after the last range that fits as a whole, before the sums are repeated.
LAST_PLACES = 64
# Ranges after the first cut from which documents of some lengths are taken.
LATER = "array<struct<since: int, cut: int, least: int, most: double>>"


def source_key(source: str | Column) -> Column:
    """The source as a key that is never null."""
    column = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))


def with_targets(sources: DataFrame, share: float = 1.0, most: float = 3.0) -> DataFrame:
    """Add ``target``: the shared-out size of each source.

    ``sources`` has one row (source_size, weight) each.  The total of all sizes
    times ``share`` is dealt out by weight; no source gets more than ``most``
    times its size, and what exceeds that is dealt to the others again.
    """
    cap = F.col("source_size") * F.lit(most)
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * min(share, most)
    level, before = 0.0, -1.0
    while level != before:
        capped = F.col("weight") * F.lit(level) >= cap
        full, weights = sources.agg(
            F.sum(F.when(capped, cap).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))
        ).first()
        before, level = level, max(level, (total - full) / weights) if weights else level
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap).cast("double"))


def _draw(keys: list[str], seed: int) -> tuple[Column, Column]:
    """A document's hash and the random odds made from it."""
    hashed = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    uniform = (hashed.bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    return hashed, uniform / (1 - uniform)


def _rank_range(odds: Column, part: Column) -> Column:
    """Random odds over inclusion odds, mapped to one of the ranges in rank order."""
    rank = odds * (1 - part) / F.nullif(part, F.lit(0.0))
    return F.floor(rank / (1 + rank) * RANGES).cast("int")


def mixing_plan(sizes: DataFrame, targets: DataFrame, keys: list[str], seed: int = 42) -> DataFrame:
    """One row for each source that says which of its documents to take.

    ``sizes`` has (source_key, size) and the key columns of every document;
    ``targets`` has (source_key, source_size, target).
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.select(
        "source_key", "source_size", "target", F.floor(ratio).cast("int").alias("whole"), (ratio - F.floor(ratio)).alias("part")
    ).checkpoint()
    hashed, odds = _draw(keys, seed)
    ranked = (
        sizes.select("source_key", "size", hashed.alias("hashed"), odds.alias("odds"))
        .join(small_side(shares.where("part > 0").select("source_key", "part")), "source_key")
        .select("source_key", "size", "hashed", _rank_range(F.col("odds"), F.col("part")).alias("range"))
    )
    up_to = Window.partitionBy("source_key").orderBy("range")
    start = F.struct(F.col("room").cast("double").alias("left"), F.array().cast("array<bigint>").alias("taken"))
    # Sources still to be filled: ``left`` words from the range ``since`` on, by documents of ``least`` to ``most`` words.
    unfilled = shares.where("part > 0").select(
        "source_key", F.lit(0).alias("since"), (F.col("part") * F.col("source_size")).cast("double").alias("left"),
        F.lit(0).alias("least"), F.lit(float("inf")).alias("most"),
    ).checkpoint()
    steps = []
    while not unfilled.isEmpty():
        fitting = ranked.join(small_side(unfilled), "source_key").where("range >= since AND size BETWEEN least AND most")
        # Ranges from the one in which a source fills up, until LAST_PLACES documents are reached.
        open_ranges = (
            fitting.groupBy("source_key", "range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.first("left").alias("left"))
            .withColumns({"through": F.sum("size").over(up_to), "before": F.sum("n").over(up_to) - F.col("n")})
            .where(F.col("through") > F.col("left"))
            .withColumn("first", F.min("before").over(Window.partitionBy("source_key")))
            .where(F.col("before") < F.col("first") + LAST_PLACES)
        )
        cut = (
            open_ranges.groupBy("source_key")
            .agg(F.min(F.struct("range", (F.col("left") - F.col("through") + F.col("size")).alias("room"))).alias("cut"), F.max("range").alias("until"))
            .select("source_key", F.col("cut.range").alias("cut"), "cut.room", "until")
            .checkpoint()
        )
        # Copies of one row share their hash and are decided together.
        near = (
            fitting.select("source_key", "size", "hashed", F.col("range").alias("at"))
            .join(small_side(cut.select("source_key", "cut", "until")), "source_key").where("at BETWEEN cut AND until")
            .groupBy("source_key", "at", "hashed").agg(F.sum("size").alias("size"))
            .groupBy("source_key").agg(F.array_sort(F.collect_list(F.struct("at", "hashed", "size"))).alias("near"))
        )
        filled = F.aggregate(
            "near", start,
            lambda s, d: F.when(
                d["size"] <= s["left"],
                F.struct((s["left"] - d["size"]).cast("double").alias("left"), F.array_append(s["taken"], d["hashed"]).alias("taken")),
            ).otherwise(s),
        )
        last = cut.join(near, "source_key").select("source_key", "cut", "until", filled.alias("filled"))
        step = unfilled.drop("left").join(last, "source_key", "left").checkpoint()
        steps.append(step.select(
            "source_key", F.struct("since", F.coalesce("cut", F.lit(RANGES + 1)).alias("cut"), "least", "most").alias("interval"), "filled.taken",
        ))
        unfilled = step.where("filled.left >= 1").select(
            "source_key", (F.col("until") + 1).alias("since"), "filled.left", F.lit(1).alias("least"), F.col("filled.left").alias("most"),
        )
    if not steps:
        return shares.select("*", F.lit(None).cast("int").alias("range"), F.expr(f"CAST(NULL AS {LATER})").alias("later"), F.array().cast("array<bigint>").alias("also"))
    decided = reduce(DataFrame.unionAll, steps).groupBy("source_key").agg(
        F.array_sort(F.collect_list("interval")).alias("intervals"), F.flatten(F.collect_list("taken")).alias("also"),
    ).select("source_key", F.col("intervals")[0]["cut"].alias("range"), F.expr("slice(intervals, 2, size(intervals))").cast(LATER).alias("later"), "also")
    return shares.join(decided, "source_key", "left").checkpoint()


def mix(df: DataFrame, plan: DataFrame, keys: list[str], size: Column, source_col: str = "source", seed: int = 42) -> DataFrame:
    """Add ``copies``, how often the mix takes each row, and its source's ``source_size`` and ``target``.

    ``size`` is the row's size as in the plan.
    """
    renamed = {name: f"{name} of the mixing plan" for name in plan.columns}
    own = plan.withColumnsRenamed(renamed)
    p = {name: F.col(f"`{new}`") for name, new in renamed.items()}
    hashed, odds = _draw(keys, seed)
    at = _rank_range(odds, p["part"])
    before = at < F.coalesce(p["range"], F.lit(RANGES + 1))
    later = F.filter(p["later"], lambda i: (at >= i["since"]) & (at < i["cut"]))
    fits = (F.size(later) > 0) & size.between(F.get(later, F.lit(0))["least"], F.get(later, F.lit(0))["most"])
    chosen = (p["part"] > 0) & (before | F.coalesce(F.array_contains(p["also"], hashed), F.lit(False)) | F.coalesce(fits, F.lit(False)))
    joined = df.join(small_side(own, 100_000), source_key(source_col) == p["source_key"], "left")
    return joined.withColumns({
        "copies": (p["whole"] + F.when(chosen, 1).otherwise(0)).cast("int"),
        "source_size": p["source_size"],
        "target": p["target"],
    }).drop(*renamed.values())


def source_weights(sizes: DataFrame) -> DataFrame:
    """Sources with their total size and the weights 1, 2, 3, 1, ... in code-point order, null last."""
    totals = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(totals, [F.col("source").asc_nulls_last()], "position")
    return numbered.select("source_key", "source_size", (F.col("position") % 3 + 1).cast("double").alias("weight"))


def mix_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The documents of a mix: every row as often as the mix takes it, with the input's columns.

    Sources are weighed as in ``source_weights`` and repeat a document at most
    three times.  Null and empty texts have no words; they follow their
    source's ratio like any other row.
    """
    keys, held = ["doc_id", "text"], "copies of the mixed row"
    sizes = docs.select("source", source_key("source").alias("source_key"), word_count(text_of("text")).alias("size"), *keys)
    narrow = sizes.select("source", "source_key", "size", F.xxhash64(*keys).alias("id")).checkpoint()
    plan = mixing_plan(narrow, with_targets(source_weights(narrow)), ["id"], seed)
    row = docs.select(F.struct("*").alias("row"), F.col("source"), F.xxhash64(*keys).alias("id"))
    mixed = mix(row, plan, ["id"], word_count(text_of("row.text")), seed=seed).withColumn(held, F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return mixed.select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes from each: its words times its copies."""
    documents = read_table(spark, data_dir, "documents")
    narrow = documents.select(
        "doc_id", "source", source_key("source").alias("source_key"),
        word_count(text_of("text")).alias("size"), F.xxhash64("doc_id", "text").alias("id"),
    ).checkpoint()
    plan = mixing_plan(narrow, with_targets(source_weights(narrow)), ["id"])
    return mix(narrow, plan, ["id"], F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
