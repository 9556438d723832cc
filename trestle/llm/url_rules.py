"""Allow and block rules for URLs, matched by a sorted sweep over prefix intervals.

With the labels of its host reversed, a URL becomes a key (``org.example/en/1``)
under which everything below a rule lies in one interval of the sort order: from
the rule's own key to just past the last key that starts with it. Such intervals
are nested or apart, never half overlapping. Rules and URLs are sorted together;
at each key the innermost open interval is the longest rule that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.llm.columns import pick
from trestle.sources import new_target, write_new_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Scheme, host and path of a URL; the path ends before a query or a fragment.
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Host and path of a rule.
_RULE = r"(?s)^([^/]*)(.*)$"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path after the host, up to a query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _key(domain: Column, path: Column) -> Column:
    """Sort key of a reversed domain and a path; a domain holds no slash, so one ends it."""
    return F.encode(F.concat(domain, F.lit("/"), path), "UTF-8")


def _rule_bounds(rules: DataFrame) -> DataFrame:
    """Keys at which another rule becomes the innermost open one.

    This is a stack of open rules as a window sees it: ``depth`` counts the open
    intervals, and after one closes, the innermost open rule is the last that
    opened at the depth fallen back to. Rules of different hosts are never
    nested, so each host is swept by itself. Columns: key, top (NULL when
    nothing is open).
    """
    parts = rules.select(
        F.translate(F.regexp_extract("rule", _RULE, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract("rule", _RULE, 2).alias("path"),
        "rule",
        "verdict",
    )
    one_each = parts.groupBy("host", "path").agg(
        F.min_by(F.struct("rule", "verdict"), F.struct(F.col("verdict") != "block", "rule")).alias("the")
    )
    opened = one_each.select(
        "host",
        _key(_reversed(F.split("host", r"\.")), F.col("path")).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("characters"),
            F.length("host").alias("host_characters"),
            "the.rule",
            "the.verdict",
        ).alias("opens"),
    )
    # No byte of UTF-8 is as high as 0xFF, so this key follows all that start with the rule's.
    closed = opened.select("host", F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(None).alias("opens"))
    in_order = Window.partitionBy("host").orderBy("key")
    at_depth = Window.partitionBy("host", "depth").orderBy("key")
    step = F.when(F.col("opens").isNull(), -1).otherwise(1)
    return (
        opened.unionByName(closed)
        .withColumn("depth", F.sum(step).over(in_order))
        .withColumn("top", F.last("opens", ignorenulls=True).over(at_depth))
        .select("key", F.when(F.col("depth") > 0, F.col("top")).alias("top"))
    )


def _innermost(probes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Sweep ``probes`` and ``bounds`` together by key; add to each probe the rule open there.

    The sort is cut into ranges of about equal size. What is open where a range
    begins is the state at the last bound of the ranges before it.
    """
    others = [name for name in probes.columns if name != "key"]
    nothing = [F.lit(None).cast(probes.schema[name].dataType).alias(name) for name in others]
    state = bounds.select("key", F.struct("top").alias("state"), *nothing)
    no_state = F.lit(None).cast(state.schema["state"].dataType).alias("state")
    # A bound comes before a probe of the same key. The other columns split keys that many probes share.
    order = [F.col("key"), F.col("state").isNull(), *[F.col(name) for name in others]]
    ranged = write_new_table(
        probes.select("key", no_state, *others)
        .unionByName(state)
        .repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id()),
        new_target(probes.sparkSession, "url-ranges"),
    )
    at_bound = F.when(F.col("state").isNotNull(), F.col("key"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("range")
        .agg(F.max_by("state", at_bound).alias("ends_with"))
        .select("range", F.last("ends_with", ignorenulls=True).over(earlier).alias("starts_with"))
    )
    so_far = Window.partitionBy("range").orderBy(*order[:2]).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("open", F.last("state", ignorenulls=True).over(so_far))
        .where(F.col("state").isNull())
        .join(starts, "range")
        .select(*others, F.coalesce("open", "starts_with")["top"].alias("top"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``pages`` has page_id and url; ``rules`` has rule (``host/path``) and verdict.
    A rule fits its host and all subdomains where the URL's path starts with the
    rule's path. Hosts compare without regard to A-Z case, paths as written. Of
    fitting rules the one with the most characters wins, then the one of the
    longer host. If a rule is listed with several verdicts, ``block`` counts. A
    URL without a fitting rule, a NULL url and one without ``://`` get
    ``default`` and a NULL rule.

    Columns: page_id, host, path, rule, verdict; one row per row of ``pages``.
    """
    rules = pick(rules, "rule", "verdict").where("rule IS NOT NULL")
    bounds = write_new_table(_rule_bounds(rules), new_target(pages.sparkSession, "url-rules"))
    labels = F.size(F.split(F.regexp_extract("rule", _RULE, 1), r"\."))
    most_labels = rules.agg(F.max(labels)).head()[0] or 1

    parts = pick(pages, "page_id", "url").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    # A rule of a parent domain fits too: ask for the host and each domain above
    # it that has no more labels than the longest rule. Repeated URLs ask once.
    top_down = F.reverse(F.split("host", r"\."))
    depths = F.sequence(F.lit(1), F.least(F.size(top_down), F.lit(most_labels)))
    domains = F.transform(depths, lambda n: F.array_join(F.slice(top_down, 1, n), "."))
    probes = (
        parts.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(domains).alias("domain"))
        .select(_key(F.col("domain"), F.col("path")).alias("key"), "host", "path")
    )
    best = _innermost(probes, bounds).groupBy("host", "path").agg(F.max("top").alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
