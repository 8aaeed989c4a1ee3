"""Toxicity by a weighted lexicon.

Texts are folded first: letters that only look Latin and digits written for
letters become the letters they stand for.  One Aho-Corasick pass then finds
all lexicon terms, which are stems and match at the start of a word, whatever
its ending.  Terms inside an exception phrase don't count, and the weights found
are divided by the length of the text.

The lexicon is learnt from labelled texts.  Each toxic text is divided among the
terms that may have earned it its label, so words that merely keep toxic company
stay out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.text import read_table, text_of

# Labelled rows that a lexicon is learnt from; of more, a share is drawn by hash.
TRAINING_ROWS = 10_000
CANDIDATES = 1_000
STEM_LENGTHS = (3, 4, 5, 6, 7)
TOXIC_FROM = 0.7

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}
# Harmless phrases around words that are otherwise insults.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pond scum", "loser bracket", "stupid simple",
)

_FOLDED = str.maketrans(LOOKALIKES | SUBSTITUTES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
_WORD = re.compile(r"[^\W\d_]{3,}")


def fold(text: str) -> str:
    """The text in lower case with lookalikes and substitutes as plain letters; its length may only change by case."""
    return text.lower().translate(_FOLDED)


class Matcher:
    """Finds words that start with a lexicon term in folded text, except inside exception phrases."""

    def __init__(self, terms: list[str], exceptions: tuple[str, ...] = EXCEPTIONS) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)), -1))
        for number, term in enumerate(terms):
            self.automaton.add_word(term, (len(term), number))
        self.automaton.make_automaton()

    def __call__(self, folded: str) -> list[int]:
        """Numbers of the terms in order of appearance."""
        found, excepted = [], []
        for last, (length, number) in self.automaton.iter(folded):
            first = last - length + 1
            if first == 0 or not folded[first - 1].isalnum():
                (excepted if number < 0 else found).append((first, last, number))
        if excepted:
            found = [f for f in found if not any(a <= f[0] and f[1] <= b for a, b, _ in excepted)]
        return [number for _, _, number in found]


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights, and the logistic curve from weight by length to probability."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    slope: float


def density(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Weight found in each hundred words, on a logarithmic scale."""
    return np.log1p(100 * weight / np.maximum(n_words, 1))


def _candidates(labelled: DataFrame) -> list[str]:
    """Stems far more frequent in toxic than in clean texts.

    Of a stem and those that it begins, only the most telling stays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                stems = {word[:n] for word in set(_WORD.findall(fold(text.as_py()))) for n in STEM_LENGTHS}
                counts.update((stem, toxic.as_py()) for stem in stems)
            if len(counts) > 500_000:
                yield table(counts)
                counts = Counter()
        yield table(counts)

    def table(counts: Counter) -> pa.RecordBatch:
        terms, labels = zip(*counts) if counts else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array(labels, pa.int32()), pa.array(counts.values(), pa.int64())], ["term", "toxic", "n"]
        )

    sides = labelled.groupBy("toxic").count().collect()
    n = {row["toxic"]: row["count"] for row in sides}
    rate = F.log((F.col("hits") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("others") + 0.5) / (n.get(0, 0) + 1))
    ranked = (
        labelled.mapInArrow(run, "term string, toxic int, n bigint").groupBy("term")
        .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("hits"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("others"))
        .where((F.col("hits") >= max(3, 0.01 * n.get(1, 0))) & (rate > 1.5))
        .orderBy(F.desc(F.sqrt("hits") * rate), F.desc(F.length("term")), "term").limit(CANDIDATES)
    )
    stems: list[str] = []
    for row in ranked.collect():
        if not any(row["term"].startswith(s) or s.startswith(row["term"]) for s in stems):
            stems.append(row["term"])
    return stems


def choose_terms(found: list[set[int]], least: float, rounds: int = 3) -> list[int]:
    """Terms that account for at least ``least`` toxic texts.

    ``found`` has the candidates in each toxic text.  A text is divided among
    its terms in proportion to the texts each accounts for, a few times over.
    Terms that many different texts share thus win over those that come in
    crowds within a few.
    """
    texts = [np.fromiter(terms, dtype=np.int64) for terms in found if terms]
    share = np.ones(max((int(t.max()) for t in texts), default=0) + 1)
    for _ in range(rounds):
        dealt = np.zeros_like(share)
        for terms in texts:
            dealt[terms] += share[terms] / max(share[terms].sum(), 1e-12)
        share = dealt
    return np.flatnonzero(share >= least).tolist()


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method with a little shrinkage."""
    design, w = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ w))
        slope = design.T @ (y - p) - 0.01 * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0]), float(w[1])


def learn_lexicon(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Lexicon:
    """A lexicon from (text, toxic) rows; without toxic rows it is empty and scores nothing as toxic."""
    labelled = labelled.where("toxic IN (0, 1)").select(text_of("text").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    n = labelled.count()
    if n > rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * rows / n))
    labelled = labelled.dropDuplicates(["text"]).checkpoint()
    terms = _candidates(labelled)
    hits = labelled.select("toxic", match_terms(terms, F.col("text")).alias("m")).select("toxic", "m.*").toPandas()
    found = [Counter(x) for x in hits["terms"]]
    toxic = hits["toxic"].to_numpy(dtype=float)
    chosen = choose_terms([set(x) for x, label in zip(found, toxic) if label], max(1.0, 0.01 * toxic.sum()))
    weights = []
    for term in chosen:
        has = np.array([term in x for x in found])
        weights.append(float(np.log((has @ toxic + 0.5) / (toxic.sum() + 1)) - np.log((has @ (1 - toxic) + 0.5) / ((1 - toxic).sum() + 1))))
    by_term = dict(zip(chosen, weights))
    weight = np.array([sum(by_term.get(t, 0) * k for t, k in x.items()) for x in found])
    intercept, slope = _logistic(density(weight, hits["n_words"].to_numpy()), toxic) if len(toxic) else (-5.0, 0.0)
    return Lexicon(tuple(terms[i] for i in chosen), tuple(weights), intercept, slope)


def match_terms(terms: list[str], text):
    """Column with n_words and the numbers of all terms found in a whole text."""

    @F.pandas_udf("n_words bigint, terms array<int>")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(terms)
        for texts in batches:
            yield pd.DataFrame({"n_words": [len(t.split()) for t in texts], "terms": [matcher(fold(t)) for t in texts]})

    return match(text)


def score_toxicity(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_terms``, the lexicon terms found in order.

    Null and empty texts score like any text without a term.  Input columns
    named like an output are replaced; every row stays.
    """
    held = "matches of the lexicon"
    m = F.col(f"`{held}`")
    terms = F.array(*map(F.lit, lexicon.terms)).cast("array<string>")
    weights = F.array(*map(F.lit, lexicon.weights)).cast("array<double>")
    weight = F.aggregate(m["terms"], F.lit(0.0), lambda total, i: total + F.get(weights, i))
    level = F.log1p(100 * weight / F.greatest(m["n_words"], F.lit(1)))
    return df.withColumn(held, match_terms(list(lexicon.terms), text_of(text_col))).withColumns({
        "score": 1 / (1 + F.exp(-(F.lit(lexicon.intercept) + F.lit(lexicon.slope) * level))),
        "toxic_terms": F.transform(m["terms"], lambda i: F.get(terms, i)),
    }).drop(held)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon that two thirds of the labelled ones taught."""
    fold_of = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold_of == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    lexicon = learn_lexicon(documents.where("NOT held_out").join(labels, "doc_id"))
    scored = score_toxicity(documents, lexicon)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_terms")
