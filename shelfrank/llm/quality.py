"""Quality rules kept as a ledger of failure bits.

Each text is measured once and every rule is evaluated once on the
measurements.  The outcome is a row of counts and one integer in which bit *i*
is set where rule *i* failed.  A policy is a versioned choice of rules, that
is, a bit mask: another policy, or the question of what a single rule costs,
is answered from the ledger without reading a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.text import WHITE_SPACE, let, read_table, text_of, words

SYMBOLS = r"[#*$%&|<>]"
FAILED = "failed_rules"
MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
)

# Rules in bit order; new ones are appended so that stored ledgers stay valid.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "upper_case": "100 * n_upper > 30 * word_chars",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "full-1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window's hash carries its position in the low bits, so one sort of
    plain integers brings equal windows together and keeps where they were.
    """
    n = F.size(tokens)

    def windows(w: Column) -> Column:
        def positions(span: Column) -> Column:
            keyed = F.transform(
                F.slice(w, F.lit(1), F.size(w) - 2),
                lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(-span).bitwiseOR(i.cast("bigint")),
            )

            def again(s: Column) -> Column:
                def same(x: Column, other: Column) -> Column:
                    return F.coalesce(x.bitwiseXOR(other).bitwiseAND(-span) == 0, F.lit(False))

                found = F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
                return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(span - 1)))

            return let(F.sort_array(keyed), again)

        return let(F.pow(F.lit(2), F.length(F.bin(F.size(w)))).cast("bigint"), positions)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3).cast("bigint"), F.coalesce(F.get(at, i + 1) - p, F.lit(3).cast("bigint"))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    return F.when(n < 4, F.lit(0).cast("bigint")).otherwise(let(windows(tokens), covered))


def measure(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements, all bigint, of each whole text.

    A null or empty text has zero everywhere.  Input columns named like a
    measurement are replaced; all others, and every row, stay.
    """
    text = text_of(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = F.struct(
        let(words(text), lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated_words(w).alias("r"))).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n"), F.size(F.array_distinct(x)).cast("bigint").alias("d"))).alias("l"),
        F.length(_without(text, WHITE_SPACE)).cast("bigint").alias("c"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("s"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("u"),
    )
    held = "measured by the quality ledger"
    m = F.col(f"`{held}`")
    return df.withColumn(held, counts).withColumns({
        "n_words": m["w"]["n"],
        "word_chars": m["c"],
        "n_symbols": m["s"],
        "n_dup_lines": m["l"]["n"] - m["l"]["d"],
        "n_repeat_words": m["w"]["r"],
        "n_lines": m["l"]["n"],
        "n_upper": m["u"],
    }).drop(held)


def ledger(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, the bits of all rules that failed."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, rule in enumerate(RULES.values())]
    return measure(df, text_col).withColumn(FAILED, reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str, failed: str = FAILED) -> Column:
    """Whether none of the policy's rules failed."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts it rejects, and texts that only it rejects.

    Entries are first counted by their failure bits, so at most one row for
    each combination of rules is ever shuffled, whatever the corpus holds.
    """
    chosen = POLICIES[policy]
    table = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).cast("bigint").alias("bit")) for rule in chosen])
    failed = F.col("failed").bitwiseAND(F.lit(mask(chosen)))
    return (
        entries.groupBy(F.col(FAILED).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
        .select("failed", "n", F.inline(table))
        .groupBy("rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(failed == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
        )
    )


def keep_good(df: DataFrame, policy: str = "full-1", text_col: str = "text") -> DataFrame:
    """The rows whose text passes the policy, with the input's columns."""
    held = "input row of the quality ledger"
    entries = ledger(df.select(F.struct("*").alias(held), text_of(text_col).alias("text")))
    return entries.where(passes(policy)).select(f"`{held}`.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    entries = ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base_failed = ~passes("base-1")
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes("full-1")).alias("kept"), FAILED,
    )
