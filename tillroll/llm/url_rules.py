"""Judge urls by nested host and path rules with one sorted sweep.

A rule names a host and the start of a path and covers the host, all its
subdomains and every path that begins so.  With the labels of a host in reverse
order (``www.example.com`` becomes ``com, example, www``) everything below a
host is one interval of the sort order, and such intervals nest.  Each task sorts
its urls by that key and walks urls and rules together, keeping the rules whose
interval holds the current host on a stack.  Nothing is shuffled, so a host that
holds a third of all pages costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for urls on ``host`` or below it whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: The rules of the registered run: English pages of one site only under www, no Spanish or French ones of .net.
SITE_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _key(host: str) -> tuple[str, ...]:
    return tuple(reversed(host.split(".")))


class _Sweep:
    """The rules that cover the current host, outermost first, while hosts arrive in key order."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.coming = iter(sorted((_key(r.host), n, r) for n, r in enumerate(rules)))
        self.next = next(self.coming, None)
        self.active: list[tuple[tuple[str, ...], Rule]] = []

    def move_to(self, key: tuple[str, ...]) -> None:
        while self.next and self.next[0] <= key:
            self._close(self.next[0])
            self.active.append((self.next[0], self.next[2]))
            self.next = next(self.coming, None)
        self._close(key)

    def _close(self, key: tuple[str, ...]) -> None:
        while self.active and key[: len(self.active[-1][0])] != self.active[-1][0]:
            self.active.pop()

    def longest(self, path: str) -> Rule | None:
        fits = [rule for _, rule in reversed(self.active) if path.startswith(rule.path)]
        return max(fits, key=lambda r: len(r.host) + len(r.path), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url", rules_at_once: int = 100_000) -> DataFrame:
    """One row per page: id, host, path, the rule that decides (null if none fits) and the verdict.

    The longest fitting rule wins (host and path together; of equal ones the deeper host, then the one
    given last).  Tasks hold ``rules_at_once`` rules at most; a longer list takes further passes over the
    urls, each keeping the longest rule so far.  Null urls and urls without ``://`` have an empty host
    and path and get ``default``.  Other columns of ``pages`` are ignored; repeated rows are each judged.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(
        F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"),
        F.lit(default).alias("verdict")).sortWithinPartitions(F.reverse(F.split("host", r"\.")))
    schema = judged.schema
    for some in batched(rules, rules_at_once):
        if not all(r.host for r in some):
            raise ValueError("a rule needs a host")
        some = tuple(r._replace(host=r.host.lower()) for r in some)

        def sweep(frames: Iterator[pd.DataFrame], some: tuple[Rule, ...] = some) -> Iterator[pd.DataFrame]:
            active, last = _Sweep(some), None
            for frame in frames:
                rules_now, verdicts = [], []
                for host, path, rule, verdict in zip(frame["host"], frame["path"], frame["rule"], frame["verdict"]):
                    if host != last:
                        active.move_to(_key(host))
                        last = host
                    best = active.longest(path)
                    if best and (not rule or len(best.host) + len(best.path) >= len(rule)):
                        rule, verdict = best.host + best.path, best.verdict
                    rules_now.append(rule)
                    verdicts.append(verdict)
                yield frame.assign(rule=pd.Series(rules_now, frame.index, object),
                                   verdict=pd.Series(verdicts, frame.index, object))

        judged = judged.mapInPandas(sweep, schema)
    return judged.withColumnRenamed("_id", id_col)


def site_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of the crawl by ``SITE_RULES``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), SITE_RULES)
