"""URL filtering by rules and by trust that spreads over links between hosts.

Rules decide the urls they fit.  Every other url gets the verdict of its host:
trust flows from trusted hosts along links, distrust flows from blocked hosts
back to those that link to them, and a host is blocked where distrust
prevails.  Both flows are personalised PageRanks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<length, rule, verdict, whole>``, else null.

    ``whole`` tells that the rule covers the whole host.  Of rules of equal length that
    both fit there can only be one for each host and path, so the choice is unique.
    """
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(
        F.lit(len(r.host) + len(r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
        F.lit(r.verdict).alias("verdict"), F.lit(r.path in ("", "/")).alias("whole"))) for r in rules]
    return F.array_max(F.array(*fits))


def link_hosts(html: Column) -> Column:
    """The hosts that a page's absolute links (``<a href>``) point to, with repeats; what it loads is no link."""
    found = F.regexp_extract_all(F.coalesce(html, F.lit("")),
                                 F.lit(r"(?i)<a\s(?:[^>]*\s)?href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s<>]+)"), 1)
    return F.transform(found, lambda h: F.translate(h, _UPPER, _LOWER))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank: ``host, score`` for all hosts that the seeds reach.

    ``edges`` has ``source, target, weight``, the weights of a source adding up to 1;
    each host of ``seeds`` gives out a mass of 1, so that scores of different seed sets can be compared.
    Stops when no score changes by more than ``tolerance`` of itself.  A host that is reached for the
    first time changes by all of its score, so the rounds go on as far as links lead.  Each round
    is written out, so a lost executor never repeats more than one.
    """
    restart = seeds.select("host", F.lit(1 - damping).alias("gain"))
    scores, change = seeds.select("host", F.lit(1.0).alias("score")), 1.0
    while change > tolerance:
        flow = (scores.join(edges, scores.host == edges.source)
                .select(F.col("target").alias("host"), (F.lit(damping) * F.col("score") * F.col("weight")).alias("gain")))
        moved = (flow.unionByName(restart).select("host", "gain", F.lit(0.0).alias("old"))
                 .unionByName(scores.select("host", F.lit(0.0).alias("gain"), F.col("score").alias("old")))
                 .groupBy("host").agg(F.sum("gain").alias("score"), F.sum("old").alias("old")))
        moved = materialize(moved)
        change = moved.agg(F.max(F.try_divide(F.abs(F.col("score") - F.col("old")), F.col("score")))).first()[0] or 0.0
        scores = moved.select("host", "score")
    return scores


def _shares(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Links in one direction, weighted so that each source gives away all it has."""
    total = edges.groupBy(source).agg(F.sum("pages").alias("total"))
    return edges.join(total, source).select(F.col(source).alias("source"), F.col(target).alias("target"),
                                            (F.col("pages") / F.col("total")).alias("weight"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", threshold: float = 0.5) -> DataFrame:
    """Judge every page's url: ``page_id, host, path, rule, verdict``.

    The longest rule that fits decides.  The rest are judged by host: it is blocked
    where distrust makes up more than ``threshold`` of the trust and distrust that
    reach it, and allowed otherwise, also where neither does.  Hosts with a page that
    a rule allows are trusted; hosts that a rule blocks as a whole are distrusted.  A
    rule for a part of a site says nothing against the rest.

    ``rules`` are written out in the plan, so they should be a short list.  Urls that are null or have no
    ``://`` have an empty host, which no link reaches.  Repeated rows are judged alike; pages that
    link to no other host add nothing.  Other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    judged = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
              .withColumn("fit", match_rule(F.col("host"), F.col("path"), rules)))
    hosts = materialize(judged.where("host <> ''").groupBy("host").agg(
        F.coalesce(F.bool_or(F.expr("fit.verdict = 'allow'")), F.lit(False)).alias("trusted"),
        F.coalesce(F.bool_or(F.expr("fit.verdict = 'block' and fit.whole")), F.lit(False)).alias("blocked")))
    edges = materialize(
        pages.select(host.alias("source"), F.explode(F.array_distinct(link_hosts(F.col(html_col)))).alias("target"))
        .where("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("pages")))

    trust = spread(_shares(edges, "source", "target"), hosts.where("trusted"))
    distrust = spread(_shares(edges, "target", "source"), hosts.where("blocked"))
    verdicts = (trust.select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust"))
                .unionByName(distrust.select("host", F.lit(0.0).alias("trust"), F.col("score").alias("distrust")))
                .groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
                .where(F.col("distrust") > F.lit(threshold) * (F.col("trust") + F.col("distrust")))
                .select("host", F.lit("block").alias("by_host")))
    return judged.join(verdicts, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "by_host", F.lit("allow")).alias("verdict"))
