"""Filters URLs by host and path rules, looked up by each rule's rarest literal token.

A rule names a host, with all its subdomains, and the start of a path. Of its whole tokens (host labels and path
segments) the one that the fewest URLs hold is its key in an index. A URL's tokens fetch the rules to try, and only those
run their regular expression. All of it is built-in column functions, without a shuffle of the pages.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.sources.tables import read_table

DEFAULT_VERDICT = "allow"


class Rule(NamedTuple):
    """``verdict`` for URLs on ``host`` or a subdomain whose path starts with ``path``, such as ``/en/``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"^(?:[^/]*\\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every URL of this rule holds; an unfinished last path segment is none."""
        return [f".{x}" for x in self.host.split(".")] + [f"/{x}" for x in self.path.split("/")[1:-1]]


PAGE_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty for null or without ``://``."""
    whole = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, whole, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge(pages: DataFrame, rules: list[Rule], default: str = DEFAULT_VERDICT) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest fitting rule decides, by name if several are as long; without one, ``rule`` is null and ``verdict`` is
    ``default``. Columns of those names that ``pages`` already has are replaced. The rules travel with the plan, so they
    should stay within some thousands. Repeated rows stay.
    """
    host, path = host_and_path("url")
    tokens = F.array_distinct(
        F.concat(
            F.transform(F.split(F.col("host"), r"\."), lambda x: F.concat(F.lit("."), x)),
            F.transform(F.split(F.col("path"), "/"), lambda x: F.concat(F.lit("/"), x)),
        )
    )
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    wanted = sorted({t for r in rules for t in r.tokens})
    held = pages.select(F.explode(F.array_intersect(tokens, F.lit(wanted))).alias("token"))
    frequency = {r["token"]: r["count"] for r in held.groupBy("token").count().collect()}  # a row per rule token at most
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (frequency.get(t, 0), t)), []).append(rule)

    def entry(rule: Rule) -> Column:
        values = {"size": len(rule.name), "name": rule.name, "verdict": rule.verdict, "pattern": rule.pattern}
        return F.struct(*[F.lit(v).alias(k) for k, v in values.items()])

    by_token = F.create_map(*[x for t, own in index.items() for x in (F.lit(t), F.array(*map(entry, own)))])
    fetched = F.flatten(F.transform(F.array_intersect(tokens, F.lit(list(index))), lambda t: by_token[t]))
    address = F.concat("host", "path")
    best = F.array_max(F.filter(fetched, lambda r: F.rlike(address, r["pattern"])))
    return (
        pages.withColumn("_best", best)
        .withColumns({"rule": F.col("_best.name"), "verdict": F.coalesce(F.col("_best.verdict"), F.lit(default))})
        .drop("_best")
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge(pages, PAGE_RULES).drop("url")
