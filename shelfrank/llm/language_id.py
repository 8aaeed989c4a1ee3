"""Language identification that weighs a text against what is known about it.

Four kinds of evidence are combined by Bayes' rule:

* the likelihood of the text's byte trigrams in each language,
* the language that its markup or metadata declares,
* a language code in its address, as a path segment or as the suffix of the host,
* the languages of other texts from its host.  A host with few texts leans on its
  domain, a domain on its suffix, and a suffix on the whole corpus.

A class of its own, "und", stands for text in no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.text import read_table, small_side, text_of
from shelfrank.llm.url_filter import host_of, path_of
from shelfrank.session import ensure_checkpoint_dir

# Texts that teach each language, drawn by hash among those up to this many bytes.
TEXTS_PER_LANGUAGE = 500
LONGEST_TAUGHT = 50_000
SLOTS = 1 << 16
NONE = "und"

DECLARED_TRUST = 0.9
ADDRESS_TRUST = 0.8
# Texts' worth of belief that a host takes over from its domain, and so on upwards.
LEAN = 5.0
# Trigrams overlap, so each carries about a third of independent evidence.
OVERLAP = 3.0


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed byte trigrams, one column for each language and the last for none."""

    languages: tuple[str, ...]
    table: np.ndarray


def trigram_slots(text: str) -> np.ndarray:
    codes = np.frombuffer(b" " + text.lower().encode("utf-8") + b" ", dtype=np.uint8).astype(np.uint32)
    return ((codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def learn_trigrams(df: DataFrame, text_col: str = "text", language_col: str = "lang", each: int = TEXTS_PER_LANGUAGE) -> TrigramModel:
    """Learn from a bounded sample of texts with a known language; null languages teach nothing."""
    known = df.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).where(
        f"language IS NOT NULL AND octet_length(text) BETWEEN 1 AND {LONGEST_TAUGHT}"
    )
    sizes = {row["language"]: row["count"] for row in known.groupBy("language").count().collect()}
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, each / n))]) if sizes else None
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("language")] * (1 << 20)).toPandas() if sizes else pd.DataFrame()
    languages = tuple(sorted(sizes))
    counts = np.full((SLOTS, len(languages) + 1), 0.1)
    for text, language in drawn.itertuples(index=False):
        np.add.at(counts[:, languages.index(language)], trigram_slots(text), 1)
    # Numbers, names and codes occur in any language: each grants a tenth of its text to them.
    shares = 0.9 * counts / counts.sum(axis=0) + 0.1 / SLOTS
    return TrigramModel(languages, np.log(shares).astype(np.float32))


def log_likelihoods(model: TrigramModel, text: Column) -> Column:
    """Array of the text's log likelihood in each language and in none; zeros for an empty text."""

    @F.pandas_udf("array<double>")
    def likelihoods(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_likelihood(text) for text in texts])

    def _likelihood(text: str) -> np.ndarray:
        if not text:
            return np.zeros(model.table.shape[1])
        slots = trigram_slots(text)
        parts = (model.table[slots[at : at + (1 << 18)]].sum(axis=0, dtype=np.float64) for at in range(0, len(slots), 1 << 18))
        return sum(parts) / OVERLAP

    return likelihoods(text)


def _agreement(named: Column, names: list[str], trust: float) -> Column:
    """Log probability of naming this language if the text is in each one; zeros where none of them is named."""
    wrong = float(np.log((1 - trust) / max(1, len(names) - 1)))
    told = F.array(*[F.when(named == name, float(np.log(trust))).otherwise(wrong) for name in names])
    return F.when(named.isin(names), told).otherwise(F.array(*[F.lit(0.0)] * len(names)))


def _sum(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _posterior(scores: Column) -> Column:
    powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda t, y: t + y))


def host_priors(evidence: DataFrame, names: list[str]) -> DataFrame:
    """(host, prior): the language shares of each host, smoothed towards its domain, its suffix and the corpus.

    ``evidence`` has (host, belief), one array of language shares for each text.
    """
    labels = F.split(F.col("host"), r"\.")
    sums = [F.sum(F.col("belief")[i]).alias(f"n{i}") for i in range(len(names))]
    counts = evidence.groupBy("host").agg(*sums).withColumns({
        "domain": F.when(F.size(labels) > 2, F.concat_ws(".", F.slice(labels, -2, 2))).otherwise(F.col("host")),
        "suffix": F.element_at(labels, -1),
    }).checkpoint()
    columns = [f"n{i}" for i in range(len(names))]

    def vector(source: str = "") -> Column:
        return F.array(*[F.col(source + c).cast("double") for c in columns])

    def lean(own: Column, above: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda t, x: t + x)
        return F.zip_with(own, above, lambda x, p: (x + LEAN * p) / (total + LEAN))

    def level(name: str) -> DataFrame:
        return counts.groupBy(name).agg(*[F.sum(c).alias(c) for c in columns]).select(name, vector().alias(f"of_{name}"))

    corpus = counts.agg(*[F.sum(c).alias(c) for c in columns]).first()
    shares = np.array([corpus[c] or 0.0 for c in columns]) + 1.0
    top = F.array(*map(F.lit, (shares / shares.sum()).tolist()))
    return (
        counts.select("host", "domain", "suffix", vector().alias("own"))
        .join(level("suffix"), "suffix").withColumn("of_suffix", lean(F.col("of_suffix"), top))
        .join(level("domain"), "domain").withColumn("of_domain", lean(F.col("of_domain"), F.col("of_suffix")))
        .select("host", lean(F.col("own"), F.col("of_domain")).alias("prior"))
        .checkpoint()
    )


def identify(df: DataFrame, model: TrigramModel, text: Column, declared: Column, address: Column, host: Column) -> DataFrame:
    """Add ``language`` and ``confidence`` to every row.

    ``declared`` is a language code from markup or metadata, ``address`` one from
    the url, ``host`` the name that texts of one origin share.  Each may be null,
    and then says nothing.  A row without any evidence gets the corpus's most
    likely language with its share as confidence, unless its text is empty: that
    is "und" with confidence 1.  Input columns named like an output are replaced.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = [*model.languages, NONE]
    told = _sum(_agreement(declared, names, DECLARED_TRUST), _agreement(address, names, ADDRESS_TRUST))
    held, place = "language evidence", "host of the text"
    weighed = df.withColumns({held: log_likelihoods(model, F.coalesce(text, F.lit(""))), place: F.coalesce(host, F.lit(""))})
    direct = _sum(F.col(f"`{held}`"), told)
    priors = host_priors(weighed.select(F.col(f"`{place}`").alias("host"), direct.alias("s")).select("host", _posterior(F.col("s")).alias("belief")), names)
    known = priors.select(F.col("host").alias(place), F.transform("prior", lambda x: F.log(x)).alias("log prior of the host"))
    final = "language shares"
    empty = F.coalesce(text, F.lit("")) == ""
    return (
        weighed.withColumn(held, direct).join(small_side(known), place, "left")
        .withColumn(held, _sum(F.col(f"`{held}`"), F.col("`log prior of the host`")))
        .withColumn(final, _posterior(F.col(f"`{held}`")))
        .withColumns({
            "language": F.when(empty, NONE).otherwise(F.get(F.array(*map(F.lit, names)), F.array_position(final, F.array_max(final)).cast("int") - 1)),
            "confidence": F.when(empty, 1.0).otherwise(F.array_max(final)),
        })
        .drop(held, place, final, "log prior of the host")
    )


def markup_language(html: Column) -> Column:
    """The language that a page's html tag declares, without its region; null if none."""
    return F.nullif(F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,3})""", 1)), F.lit(""))


def address_language(url: Column, languages: tuple[str, ...]) -> Column:
    """A language code that is the url's first path segment or the suffix of its host; null if none."""
    segment, suffix = F.regexp_extract(path_of(url), r"^/([a-z]{2})(?:/|$)", 1), F.regexp_extract(host_of(url), r"\.([a-z]{2})$", 1)
    return F.when(segment.isin(*languages), segment).when(suffix.isin(*languages), suffix)


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are in one of the corpus's languages, with the input's columns.

    ``lang`` counts as the declared language and ``source`` as the host.
    Documents in no language, or in none with the least confidence, go.
    """
    model, row = learn_trigrams(docs), "identified row"
    held = docs.select(F.struct("*").alias(row), "text", "lang", "source")
    found = identify(held, model, F.col("text"), F.col("lang"), F.lit(None).cast("string"), F.col("source"))
    return found.where((F.col("language") != NONE) & (F.col("confidence") >= least)).select(f"`{row}`.*")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and of every web page, as judged with all the evidence each has."""
    documents, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    model = learn_trigrams(documents)
    nothing = F.lit(None)
    texts = documents.select(
        "doc_id", nothing.cast("bigint").alias("page_id"), text_of("text").alias("text"), F.col("lang").alias("declared"),
        nothing.cast("string").alias("address"), F.col("source").alias("host"),
    ).unionByName(pages.select(
        nothing.cast("bigint").alias("doc_id"), "page_id", visible_text(text_of("html")).alias("text"),
        markup_language(text_of("html")).alias("declared"), address_language(F.col("url"), model.languages).alias("address"),
        host_of(F.col("url")).alias("host"),
    ))
    found = identify(texts, model, F.col("text"), F.col("declared"), F.col("address"), F.col("host"))
    kept = (F.col("language") != NONE) & (F.col("confidence") >= 0.5)
    return found.select("doc_id", "page_id", "language", "confidence", "declared", kept.alias("kept"))
