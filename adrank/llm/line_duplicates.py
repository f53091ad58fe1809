"""Boilerplate lines of web pages, by how common each line is on its own site.

Navigation, footers and notices repeat on most pages of a site but may be rare
in the corpus. So pages are grouped by host, and a line is boilerplate if more
than ``ratio`` of the host's pages contain it. Small sites prove little: a line on
fewer than ``least_pages`` pages must be on two at least, and on most of the site.

A host can't have more such lines than an average page has lines, divided by
the ratio, so each host's list is short. It is joined to the host's pages
under ``SALTS`` keys, which spreads a host that holds a third of all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32
# Elements whose content isn't text, comments, and tags that end a line of text.
HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|html|li"
    r"|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def lines_of(html: Column) -> Column:
    """The visible lines of a page in order: tags removed, spaces squeezed, no empty lines."""
    shown = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "\n")
    parts = F.split(F.regexp_replace(shown, BREAKS, "\n"), "\n")
    plain = F.transform(parts, lambda x: F.trim(F.regexp_replace(F.regexp_replace(x, "<[^>]*>", ""), r"\s+", " ")))
    return F.filter(plain, lambda x: x != "")


def drop_site_lines(
    pages: DataFrame,
    ratio: float = 0.1,
    least_pages: int = 5,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """The text of every page without its site's boilerplate lines.

    Columns: the id, ``host``, ``text`` (kept lines joined by line feeds),
    ``lines`` (before) and ``dropped``. A line counts once per page, and every
    occurrence of a boilerplate line is dropped. Null pages have no lines;
    pages without a host count as one site.
    """
    read = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), lines_of(F.col(html_col)).alias("line_list"))
    keys = F.transform("line_list", lambda x: F.unhex(F.md5(x)))
    counted = (
        read.select("host", F.explode(F.array_distinct(keys)).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= min(least_pages, 2))
    )
    sizes = pages.groupBy(host_of(F.col(url_col)).alias("host")).agg(F.count(F.lit(1)).alias("total"))
    common = (
        counted.join(sizes, "host")
        .where((F.col("pages") > ratio * F.col("total")) & ((F.col("pages") >= least_pages) | (2 * F.col("pages") > F.col("total"))))
        .groupBy("host")
        .agg(F.collect_set("line").alias("common"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    salted = read.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    joined = salted.join(common, ["host", "salt"], "left")
    kept = F.when(F.col("common").isNull(), F.col("line_list")).otherwise(
        F.filter("line_list", lambda x: ~F.array_contains(F.col("common"), F.unhex(F.md5(x))))
    )
    return joined.withColumn("kept", kept).select(
        F.col("id").alias(id_col),
        "host",
        F.array_join("kept", "\n").alias("text"),
        F.size("line_list").alias("lines"),
        (F.size("line_list") - F.size("kept")).alias("dropped"),
    )
