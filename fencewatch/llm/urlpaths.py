"""URL filter: written rules first, then path templates learned from the pages that rules judge.

The pages of a host form a tree of path segments.  From the top down, segments
that are rare below their parent become a wildcard, and the frequent ones whose
pages are judged alike become one branch.  What remains are templates such as
``/{de|fr}/*``.  A template whose pages are mostly blocked by rules is blocked
as a whole, and with it the pages that no rule covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.llm.text import rows
from fencewatch.sources.tables import run_folder, table_path, write_version

ALLOW, BLOCK = "allow", "block"
# Chi-square limit for two degrees of freedom at 1%.
ALIKE = 9.21


class Rule(NamedTuple):
    """A verdict on a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


# Sections of sites that an editor has judged.
RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL, as written; both empty where it is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), "^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` and ``label``, the longest rule that fits the page's host and path, and its verdict, else NULL.

    The rules are a list written by hand: each becomes a part of one expression.
    """
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))

    def choose(value) -> Column:
        chosen = F.lit(None).cast("string")
        for rule in reversed(longest_first):
            on_host = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
            chosen = F.when(on_host & F.startswith("path", F.lit(rule.path)), F.lit(value(rule))).otherwise(chosen)
        return chosen

    return pages.withColumns({"rule": choose(lambda r: r.host + r.path), "label": choose(lambda r: r.verdict)})


def _differ(a: Sequence[int], b: Sequence[int]) -> bool:
    """Whether the counts of two branches differ more than chance explains."""
    total_a, total_b = sum(a), sum(b)
    score = 0.0
    for x, y in zip(a, b):
        if x + y:
            expected = (x + y) * total_a / (total_a + total_b), (x + y) * total_b / (total_a + total_b)
            score += (x - expected[0]) ** 2 / expected[0] + (y - expected[1]) ** 2 / expected[1]
    return score > ALIKE


def merge_alike(branches: list[tuple[str, list[int]]]) -> dict[str, str]:
    """Names of merged branches by segment; the largest branches are placed first, each with the first it is like."""
    merged: list[tuple[list[str], list[int]]] = []
    for segment, counts in sorted(branches, key=lambda b: (-sum(b[1]), b[0])):
        for names, sums in merged:
            if not _differ(sums, counts):
                names.append(segment)
                sums[:] = map(sum, zip(sums, counts))
                break
        else:
            merged.append(([segment], list(counts)))
    return {s: s if len(names) == 1 else "{" + "|".join(sorted(names)) + "}" for names, _ in merged for s in names}


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            (host, template, segment, name)
            for host, template, branches in rows([batch], "host", "template", "branches")
            for segment, name in merge_alike([(b["segment"], [b["allowed"], b["blocked"], b["open"]]) for b in branches]).items()
        ]
        columns = zip(*found) if found else ((), (), (), ())
        yield pa.record_batch([pa.array(c, pa.string()) for c in columns], names=["host", "template", "segment", "branch"])


def path_templates(paths: DataFrame, min_pages: int = 5, min_share: float = 0.05, max_depth: int = 6) -> DataFrame:
    """(host, path, template, allowed, blocked, open) of every distinct host and path.

    ``paths`` has host, path and the numbers of pages there by label.  A
    segment keeps its own branch with at least ``min_pages`` pages and
    ``min_share`` of its parent's, so a parent has few branches whatever the
    size of the host.  Segments below ``max_depth`` are ``**`` together.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    counts = ["allowed", "blocked", "open"]
    tree = paths.select("host", "path", *counts, segments.alias("segments"), F.lit("").alias("template"))
    depth = tree.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(min(depth, max_depth)):
        here = tree.withColumn("segment", F.get("segments", F.lit(level)))
        children = here.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in counts])
        children = children.withColumn("pages", F.expr("allowed + blocked + open"))
        parents = children.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"))
        frequent = children.join(parents, ["host", "template"]).where(
            (F.col("pages") >= min_pages) & (F.col("pages") >= min_share * F.col("all_pages"))
        )
        branches = (
            frequent.groupBy("host", "template")
            .agg(F.collect_list(F.struct("segment", *counts)).alias("branches"))
            .mapInArrow(_merge_batches, "host string, template string, segment string, branch string")
        )
        step = F.when(F.col("segment").isNotNull(), F.concat(F.lit("/"), F.coalesce("branch", F.lit("*")))).otherwise("")
        tree = here.join(branches, ["host", "template", "segment"], "left").select(
            "host", "path", *counts, "segments", F.concat("template", step).alias("template")
        )
        tree = write_version(tree, run_folder(paths.sparkSession, "path_templates"))
    deeper = F.when(F.size("segments") > max_depth, F.lit("/**")).otherwise("")
    return tree.select("host", "path", F.concat("template", deeper).alias("template"), *counts)


def rejected_templates(templates: DataFrame, prior: float = 0.1, smoothing: float = 5.0, least: float = 0.6) -> DataFrame:
    """(host, template, purity) of the templates whose expected share of bad pages is at least ``least``.

    Pages that rules judge count as judged; the others, and ``smoothing`` more,
    count as bad at the rate ``prior``.  So a template is only rejected on the
    strength of many blocked pages, and never where most pages are unjudged.
    """
    sums = templates.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("allowed", "blocked", "open")])
    bad = F.col("blocked") + prior * (F.col("open") + smoothing)
    purity = bad / (F.col("allowed") + F.col("blocked") + F.col("open") + smoothing)
    return sums.select("host", "template", purity.alias("purity")).where(F.col("purity") >= least)


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = tuple(RULES)) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page, repeated rows included.

    The longest rule that fits decides.  A page without one is blocked when its
    path template is rejected, else allowed; this includes pages without a
    readable URL.  Other columns are ignored.
    """
    host, path = split_url(F.col("url").cast("string"))
    known = apply_rules(pages.select("page_id", host.alias("host"), path.alias("path")), rules)
    paths = known.groupBy("host", "path").agg(
        F.count_if(F.col("label") == ALLOW).alias("allowed"),
        F.count_if(F.col("label") == BLOCK).alias("blocked"),
        F.count_if(F.col("label").isNull()).alias("open"),
    )
    templates = path_templates(write_version(paths, run_folder(pages.sparkSession, "url_paths")))
    bad = templates.join(rejected_templates(templates), ["host", "template"]).where("open > 0")
    bad = bad.select("host", "path", F.lit(BLOCK).alias("learned"))
    return known.join(bad, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("label", "learned", F.lit(ALLOW)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URLs of all stored pages."""
    return filter_urls(spark.read.parquet(table_path(root, "pages")).select("page_id", "url"))
