"""Allow and block rules for URLs, matched by host and path prefix.

A rule is a host and a path prefix.  It holds for the host and all its
subdomains, and the longest rule that fits a URL decides.

With the labels of hosts reversed (``org.example/`` + path) a rule becomes a
prefix, and a prefix is an interval of the sorted keys.  Prefix intervals are
nested or apart, so one pass over rules and URLs in key order needs only a
stack of the rules it is inside.  Each rule's opening row carries itself, its
closing row carries the rule below it on the stack, and a URL takes what the
last such row carried.  A URL asks once for each parent domain that any rule
could name.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeatures.llm.ordered import in_order, last_before

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_place(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower()),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def _key(labels: Column, path: Column) -> Column:
    """Sort key: reversed labels, a slash (no host has one), the path, as bytes."""
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("/"), path), "UTF-8")


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _rule_rows(rules: DataFrame) -> DataFrame:
    """Opening and closing rows of every rule, each with the rule then on top."""
    named = (
        rules.where(F.col("host") != "")
        .groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.max("verdict").alias("verdict"))  # of contradicting rules, block wins
        .select(
            _key(_labels(F.col("host")), F.col("path")).alias("key"),
            F.struct(
                F.length(F.concat("host", "path")).alias("size"),
                F.length("host").alias("host_size"),
                F.concat("host", "path").alias("rule"),
                "verdict",
            ).alias("top"),
        )
    )
    shorter = named.select("key", F.explode(F.sequence(F.lit(1), F.length("key") - 1)).alias("n")).select(
        F.col("key").alias("inner"), F.expr("substring(key, 1, n)").alias("key")
    )
    below = shorter.join(named, "key").groupBy(F.col("inner").alias("key")).agg(F.max_by("top", F.length("key")).alias("below"))
    both = named.join(below, "key", "left")
    closing = F.struct(F.concat("key", F.unhex(F.lit("FF"))).alias("key"), F.coalesce(
        "below", F.struct(F.lit(0).alias("size"), F.lit(0).alias("host_size"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    ).alias("top"))
    return both.select(F.explode(F.array(F.struct("key", "top"), closing)).alias("row")).select("row.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rules`` has host, path and verdict (allow or block).  The longest rule,
    counting host and path, decides; of equally long ones the one with the
    longer host.  Pages that no rule fits, and those whose URL is NULL or has
    no ``://``, get a NULL rule and the ``default`` verdict.  Repeated pages
    stay repeated.  Columns of ``pages`` named like the four are replaced; no
    rules or no pages are fine.
    """
    host, path = url_place(F.col(url))
    placed = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    longest = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.length("path")).alias("chars")
    ).first()
    labels, chars = longest["labels"] or 0, longest["chars"] or 0

    # What lies beyond the longest rule can't change an answer.
    stem = F.substring("path", 1, chars)
    places = placed.where(F.col("host") != "").select("host", stem.alias("stem")).distinct()
    reversed_host = _labels(F.col("host"))
    asked = places.select(
        "host", "stem", F.explode(F.sequence(F.lit(1), F.least(F.size(reversed_host), F.lit(max(labels, 1))))).alias("n")
    ).select(_key(F.slice(reversed_host, 1, F.col("n")), F.col("stem")).alias("key"), "host", "stem")
    # At equal keys a rule's row, which has no host, comes first.
    order = [F.col("key"), F.coalesce("host", F.lit("")), F.coalesce("stem", F.lit(""))]
    rows = _rule_rows(rules).unionByName(asked, allowMissingColumns=True)
    swept = last_before(in_order(rows, order, "url-sweep"), order, {"top": F.col("top")})
    best = (
        swept.where(F.col("host").isNotNull())
        .groupBy("host", "stem")
        .agg(F.max("top").alias("top"))
        .select("host", "stem", "top.rule", "top.verdict")
    )
    rows = placed.select(F.struct(*placed.columns).alias("page"), "host", stem.alias("stem"))
    return rows.join(best, ["host", "stem"], "left").select("page.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
