"""URL filtering by allow and block rules that also reach a page's aliases.

A rule names a host, with all its subdomains, and the start of a path; the
longest rule that fits an address decides.  Addresses joined by redirects or
canonical links are the same page under several names.  Their connected
component passes a block on to members without a rule of their own, unless a
member is explicitly allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.text import read_table, small_side, text_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for one host, its subdomains, and all paths that start alike."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


PAGE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """From the first :// up to a slash, question mark, hash or the end; A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(text_of(url), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end; else empty."""
    return F.regexp_extract(text_of(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """Host, path and query: the name under which a page takes part in links; null without a host."""
    query = F.regexp_extract(text_of(url), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), query))


def decide(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct (size, verdict, name); null where none fits.

    The list is configuration and is compared rule by rule.  Of two rules of
    one length the one that blocks comes last, so the allowing one wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "allow", r.name))
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.name).alias("name")),
        )
        for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,name:string>"))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges (a, b) between addresses: canonical links and immediate refreshes that a page declares.

    Targets that start with one slash are completed with the page's host; other
    relative targets and unreadable ones give no edge.
    """
    html, url = text_of(html_col), F.col(url_col)
    canonical = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    targets = F.array(
        F.regexp_extract(canonical, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    target = F.col("target")
    full = (
        F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(F.lit("http://"), host_of(url), target))
        .otherwise(target)
    )
    declared = pages.select(url, targets.alias("targets")).where(F.array_join("targets", "") != "")
    return (
        declared.select(url, F.explode("targets").alias("target"))
        .select(address_of(url).alias("a"), address_of(full).alias("b"))
        .where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    )


def judge_urls(
    df: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = PAGE_RULES, url_col: str = "url"
) -> DataFrame:
    """Add host, path, rule and verdict to every row.

    ``links`` holds edges (a, b) between addresses, from redirects and
    canonical links.  A row's own rule decides first.  Without one, an
    explicitly allowed alias allows it, else a blocked alias blocks it, else it
    is allowed.  A null url, or one without ``://``, has an empty host and path
    and is allowed.  Input columns named like an output are replaced.
    """
    nodes = connected_components(links, "a", "b")
    as_url = F.concat(F.lit("http://"), F.col("node"))
    ruled = nodes.withColumn("own", decide(host_of(as_url), path_of(as_url), rules)["verdict"])
    components = ruled.groupBy("component").agg(F.min("own").alias("inherited"))  # "allow" sorts before "block"
    aliases = (
        nodes.join(components.where("inherited IS NOT NULL"), "component")
        .select(F.col("node").alias("alias of a judged url"), F.col("inherited").alias("verdict by aliases"))
        .checkpoint()
    )
    judged = df.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    held = "rule of a judged url"
    judged = judged.withColumn(held, decide(F.col("host"), F.col("path"), rules))
    return (
        judged.join(small_side(aliases), address_of(F.col(url_col)) == F.col("alias of a judged url"), "left")
        .withColumns({
            "rule": F.col(f"`{held}`")["name"],
            "verdict": F.coalesce(F.col(f"`{held}`")["verdict"], F.col("verdict by aliases"), F.lit("allow")),
        })
        .drop(held, "alias of a judged url", "verdict by aliases")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages")
    judged = judge_urls(pages.select("page_id", "url"), page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")
