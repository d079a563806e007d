"""Allow and block rules on hosts and paths, applied by one sorted sweep.

A host is written with its labels reversed and closed by a dot (``www.example.com`` is ``com.example.www.``),
so that a host and all its subdomains form one interval of keys. Rules and urls are sorted together by key;
the sweep carries the stack of rules whose interval is open, and each url takes the longest rule of that stack
whose path its own path starts with. Urls are dealt evenly into slices, each swept on its own against all
rules, so a host that owns a third of the urls does not meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLICES_PER_PARTITION = 8


class UrlRule(NamedTuple):
    """Applies ``verdict`` to urls of ``host`` or a subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null url or one without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def open_rules(rules: Sequence[UrlRule]) -> list[tuple[str, list[UrlRule]]]:
    """The key positions where the set of open rules changes, with the rules open from there on, longest first."""
    by_host: dict[str, list[UrlRule]] = {}
    for rule in dict.fromkeys(rules):
        by_host.setdefault(".".join(reversed(rule.host.translate(str.maketrans(UPPER, LOWER)).split("."))), []).append(rule)
    # '/' is the character after '.', so it closes the interval of all keys that start with the host's key.
    edges = sorted([(f"{h}.", True, h) for h in by_host] + [(f"{h}/", False, h) for h in by_host])
    stack: list[str] = []
    changes: dict[str, list[UrlRule]] = {}
    for key, opens, host in edges:
        if opens:
            stack.append(host)
        else:
            stack.remove(host)
        active = [r for h in stack for r in by_host[h]]
        changes[key] = sorted(active, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != "block", r))
    return sorted(changes.items())


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Give every row's url the verdict of its longest fitting rule, or ``default`` where none fits.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule, null if none) and ``verdict``,
    one row per input row. The longest rule is that with the most characters in host and path together; of
    equally long ones that with the longer host wins, then a blocking one. A null url, or one without ``://``,
    has an empty host and path and takes the default. Other columns are ignored. ``rules`` is a list held by the
    caller; every slice gets a copy of it.
    """
    spark = pages.sparkSession
    slices = SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    one = "struct<rule: string, path: string, verdict: string>"
    urls = pages.select(
        F.pmod(F.xxhash64(id_col, url_col), F.lit(slices)).cast("int").alias("slice"),
        host_key(url_host(F.col(url_col))).alias("key"),
        F.lit(1).alias("turn"),
        F.lit(None).cast(f"array<{one}>").alias("open"),
        F.col(id_col).alias("page_id"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
    )
    entries = [
        F.struct(
            F.lit(key).alias("key"),
            F.array(*(F.struct(F.lit(r.host + r.path), F.lit(r.path), F.lit(r.verdict)) for r in active))
            .cast(f"array<{one}>").alias("open"),
        )
        for key, active in open_rules(rules)
    ]
    if not entries:
        swept = urls
    else:
        changes = spark.range(slices).select(F.col("id").cast("int").alias("slice"), F.inline(F.array(*entries)))
        changes = changes.select("slice", "key", F.lit(0).alias("turn"), "open")
        swept = urls.unionByName(changes, allowMissingColumns=True)
    sweep = W.partitionBy("slice").orderBy("key", "turn").rowsBetween(W.unboundedPreceding, W.currentRow)
    fitting = F.filter(F.col("active"), lambda r: F.startswith(F.col("path"), r["path"]))
    return (
        swept.withColumn("active", F.last("open", ignorenulls=True).over(sweep))
        .filter("turn = 1")
        .withColumn("won", F.get(fitting, F.lit(0)))
        .select("page_id", "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict"))
    )
