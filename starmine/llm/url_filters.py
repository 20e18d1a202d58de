"""Allow and block rules on host and path, applied to every url by a sorted sweep.

A host's labels are written in reverse (``www.example.com`` becomes ``com.example.www.``), so
a rule for a host and all its subdomains covers one interval of the sorted keys, and intervals
either nest or lie apart. Sweeping the sorted keys, the rules that can hold at a url are those
open at the last rule start before it: that rule's own stack. The urls are dealt evenly over
slices, each of which also gets the rule starts, so a host with very many urls is no hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules ``(host, path, verdict)`` as a table; longer lists can be read from storage."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each rule host its key and stack: the rules of that host and of all hosts above it.

    The same host and path given twice with different verdicts counts as ``block``.
    """
    own = (
        rules.na.drop(subset=["host", "path", "verdict"])
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", reversed_host(F.col("host")))
    )
    rule = F.concat("host", "path")
    opened = own.groupBy("key").agg(
        F.collect_list(
            F.struct(F.length(rule).alias("size"), rule.alias("rule"), "key", "path", "verdict")
        ).alias("own")
    )
    labels = F.split(F.rtrim(F.col("key"), F.lit(".")), r"\.")
    above = opened.select(
        "key",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(labels)),
                lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")),
            )
        ).alias("upper"),
    )
    uppers = opened.select(F.col("key").alias("upper"), "own")
    return above.join(uppers, "upper").groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", slices: int | None = None
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url).

    A rule holds for its host and all subdomains where the url's path starts with the rule's
    path; of several, the longest wins. Without one, ``rule`` is null and the verdict is
    ``default``. A null url, or one without ``://``, has an empty host and path. Repeated
    pages are judged one by one; no pages give no rows.

    ``slices`` (default: four for each shuffle partition) is how many parts the urls are
    dealt into; the rule list is copied once into each.
    """
    slices = slices or 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stacks = rule_stacks(rules)
    urls = pages.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(slices)).cast("int").alias("slice"),
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    urls = urls.withColumn("key", reversed_host(F.col("host"))).withColumn("is_url", F.lit(True))
    starts = stacks.select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "key", "stack", F.lit(False).alias("is_url")
    )
    sweep = Window.partitionBy("slice").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        urls.unionByName(starts, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .filter("is_url")
    )
    holds = F.filter("stack", lambda r: F.col("key").startswith(r["key"]) & F.col("path").startswith(r["path"]))
    best = F.array_max(holds)
    return swept.withColumn("best", best).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
