"""Removing boilerplate lines that recur across the pages of one site.

A line's frequency is relative to its host: the pages of the host that hold
the line, divided by all pages of that host.  Lines above a set ratio are
navigation, notices and footers, and are dropped from every page of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

#: A line on more than this share of a host's pages is boilerplate.
MAX_RATIO = 0.3
#: A line must also recur on this many pages: on a host with one page every line would have ratio 1.
MIN_PAGES = 2

HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = r"(?i)</?(?:p|div|li|ul|ol|nav|h[1-6]|br|hr|tr|table|article|section|header|footer|aside|main|title|head|body|blockquote|pre)\b[^>]*>"
#: White space other than a single space.
WHITE = r"[ \t\r\f\x0B]{2,}|[\t\r\f\x0B]"
ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def host(url: Column) -> Column:
    """The lower-cased host of a URL without user, port or path; empty if there is none."""
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)


def text_lines(html: Column) -> Column:
    """The visible, non-empty lines of a page, with white space collapsed."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), r"<[^>]*>", "")
    for name, char in ENTITIES:
        text = F.replace(text, F.lit(name), F.lit(char))
    lines = F.split(F.regexp_replace(text, WHITE, " "), "\n")
    return F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != "")


def drop_site_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Every page as text without its host's boilerplate lines.

    Returns ``page_id, host, n_lines, n_removed, text``, one row per input
    row.  A page counts once for each different line it holds.  Pages without
    a usable URL form one group with an empty host.  NULL or empty HTML gives
    an empty text.
    """
    # HTML is taken apart once; both passes read the lines.
    folder = new_work_dir(pages.sparkSession, "site-lines")
    pages.select("page_id", host(F.col("url")).alias("host"), text_lines(F.col("html")).alias("lines")).write.parquet(folder)
    split = pages.sparkSession.read.parquet(folder)
    hashes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    held = split.select("page_id", "host", F.explode(hashes).alias("line"))
    totals = split.groupBy("host").agg(F.count("*").alias("pages"))
    common = (
        held.groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_pages)
        .join(totals, "host")
        .where(F.col("n") > F.lit(max_ratio) * F.col("pages"))
        .select("host", "line")
    )
    # What to drop is listed by page, so that page texts meet it in one join and never travel line by line.
    listed = (
        held.join(common, ["host", "line"])
        .groupBy("page_id", "host")
        .agg(F.collect_set("line").alias("drop"))
        .select(F.col("page_id").alias("_page"), F.col("host").alias("_host"), "drop")
    )
    both = split.join(listed, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("host") == F.col("_host")), "left")
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("drop", F.xxhash64(x)))
    )
    return both.select(
        "page_id",
        "host",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(kept)).cast("long").alias("n_removed"),
        F.array_join(kept, "\n").alias("text"),
    )
