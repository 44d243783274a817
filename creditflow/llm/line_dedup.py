"""Removal of boilerplate lines by their frequency within a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import written

#: Elements that end a line of visible text.
_BLOCKS = "address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"


def html_lines(html: Column) -> Column:
    """The visible text of a page as an array of trimmed lines that aren't empty."""
    seen = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    broken = F.regexp_replace(F.regexp_replace(seen, r"\s+", " "), rf"(?i)</?(?:{_BLOCKS})\b[^>]*>", "\n")
    return text_lines(F.regexp_replace(broken, r"<[^>]*>", ""))


def text_lines(text: Column) -> Column:
    """The lines of a text, trimmed, without empty ones; null has none."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\R"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def url_host(url: Column) -> Column:
    """The host of a url in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:]*://([^/?#]*)", 1))


def drop_site_boilerplate(pages: DataFrame, host: Column, lines: Column, id_col: str = "page_id",
                          ratio: float = 0.005, min_pages: int = 3) -> DataFrame:
    """Drop the lines that too many pages of the same site have.

    A line is boilerplate where the number of the site's pages that contain it,
    divided by the site's number of pages, exceeds ``ratio``, and at least
    ``min_pages`` pages contain it.  Sites rotate their footers and ads, so that each
    stands on a few pages in a hundred only; the default ratio is below that, and
    on sites of less than 600 pages ``min_pages`` alone decides.  Returns one row per
    page: the id, ``host``, ``text`` (kept lines in order), ``n_lines`` and ``n_dropped``.

    A line counts once for each page, however often it is repeated there, and
    every repeat is dropped.  Pages without a host form one site of their own.  A
    page without lines has an empty text.  Repeated rows count as pages.
    Other columns are ignored.

    A site has at most ``mean lines per page / ratio`` boilerplate lines, so its list of
    them stays small however many pages it has.  Lines are compared by a 64-bit hash.
    """
    page = pages.select(F.col(id_col).alias("id"), F.coalesce(host, F.lit("")).alias("host"), lines.alias("lines"))
    marks = page.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("mark"))
    totals = page.groupBy("host").agg(F.count("*").alias("pages"))
    boilerplate = written(marks.groupBy("host", "mark").agg(F.count("*").alias("with_line"))
                   .where(F.col("with_line") >= min_pages)
                   .join(totals, "host").where(F.col("with_line") > ratio * F.col("pages"))
                   .groupBy("host").agg(F.collect_list("mark").alias("marks")), "site_boilerplate")
    # The intersection hashes the site's list once a page, instead of searching it for every line.
    found = F.array_intersect(F.transform("lines", lambda x: F.xxhash64(x)), F.col("marks"))
    kept = F.when(F.col("found").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("found", F.xxhash64(x))))
    return (page.join(boilerplate, "host", "left").withColumn("found", found)
            .select(F.col("id").alias(id_col), "host", F.array_join(kept, "\n").alias("text"),
                    F.size("lines").alias("n_lines"), (F.size("lines") - F.size(kept)).alias("n_dropped")))
