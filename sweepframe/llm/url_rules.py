"""Allow and block urls by host and path rules, looked up by each rule's rarest literal token."""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Holds for ``host`` and its subdomains where the url's path starts with ``path``.

    ``*`` in the path stands for any characters.
    """

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def tokens(self) -> set[str]:
        """Host labels and whole path segments that any fitting url must contain."""
        segments = [s for s in self.path.split("/")[1:-1] if s and "*" not in s]
        return {f".{label}" for label in self.host.split(".")} | {f"/{s}" for s in segments}

    def pattern(self) -> str:
        path = ".*".join(re.escape(part) for part in self.path.split("*"))
        return rf"(?s)\A(?:[^/]*\.)?{re.escape(self.host)}{path}"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels (marked ``.``) and path segments (marked ``/``)."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("/"), x))
    return F.array_union(labels, segments)


def rarest_token_index(urls: DataFrame, rules: list[UrlRule]) -> dict[str, list[UrlRule]]:
    """Each rule under that of its tokens which the fewest urls contain. ``urls`` has ``host`` and ``path``."""
    known = sorted(set().union(*(r.tokens() for r in rules)))
    found = F.array_intersect(url_tokens(F.col("host"), F.col("path")), F.array(*map(F.lit, known)))
    seen = {r["token"]: r["count"] for r in urls.select(F.explode(found).alias("token")).groupBy("token").count().collect()}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (seen.get(t, 0), t))].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides (of equal ones, the last by name); where
    none fits, ``rule`` is null and the verdict is ``default``. A url that is
    null or has no ``://`` has an empty host and path. The rules are a list of up to a few
    thousand held in the query itself; each url runs only the patterns that one
    of its own tokens fetches. Columns of the same names are replaced.
    """
    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    entries = []
    for token, fetched in rarest_token_index(parts, rules).items():
        entries += [F.lit(token), F.array(*(F.struct(
            F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("rule"),
            F.lit(r.verdict).alias("verdict"), F.lit(r.pattern()).alias("pattern")) for r in fetched))]
    index = F.create_map(*entries)
    target = F.concat("host", "path")
    candidates = F.flatten(F.filter(F.transform(url_tokens(F.col("host"), F.col("path")),
                                                lambda t: F.try_element_at(index, t)), lambda c: c.isNotNull()))
    best = F.array_max(F.filter(candidates, lambda r: F.regexp_like(target, r["pattern"])))
    return (parts.withColumn("_best", best)
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_best"))
