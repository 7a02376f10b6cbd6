"""Main text of web pages: subtrees that recur across a site are its template and are cut out."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from shoplens.llm.html import content_and_candidates, main_text
from shoplens.llm.staging import Staging

#: A subtree belongs to the template once so many different pages of its host have it, and so many in a hundred of them.
MANY_PAGES, PERCENT_OF_PAGES = 5, 10


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty for a null or relative one."""
    return F.lower(F.coalesce(F.regexp_extract(url.cast("string"), r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))


@F.arrow_udf(T.StructType().add("content", T.LongType()).add("blocks", T.ArrayType(T.LongType())))
def _candidates(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        found = [content_and_candidates(page or "") for page in column.to_pylist()]
        contents, blocks = pa.array([c for c, _ in found], pa.int64()), pa.array([list(b) for _, b in found], pa.list_(pa.int64()))
        yield pa.StructArray.from_arrays([contents, blocks], ["content", "blocks"])


@F.arrow_udf(T.StringType())
def _text(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, templates in columns:
        texts = [main_text(page or "", set(template or ())) for page, template in zip(pages.to_pylist(), templates.to_pylist())]
        yield pa.array(texts, pa.string())


def extract_text(pages: DataFrame, many_pages: int = MANY_PAGES) -> DataFrame:
    """The main text of every page.

    Every block of a page is hashed with all it contains, and Spark counts on
    how many pages of a host each hash occurs.  Blocks on ``many_pages`` or
    more, and on a tenth of the host's pages, are the site's template and are
    deleted, as are elements whose tag or class says that they aren't text.
    Pages with the same text count as one, so a page that is served under many
    URLs keeps its lists and tables.  Articles and their paragraphs are never
    taken for a template, however often a site repeats them.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each row.  A
    null page counts as empty and has an empty text.  Pages without a host are
    counted together.  Rows that share a page_id share their template blocks.
    """
    staging = Staging(pages, "pages")
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), _candidates("html").alias("found"))
    blocks = staging.save(found.select("page_id", "host", "found.*"), "blocks")
    different = blocks.groupBy("host", "content").agg(F.first("blocks").alias("blocks"))
    counts = different.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").agg(F.count("*").alias("pages"))
    hosts = blocks.groupBy("host").agg(F.count_distinct("content").alias("all_pages"))
    template = counts.where(F.col("pages") >= many_pages).join(hosts, "host").where(100 * F.col("pages") >= PERCENT_OF_PAGES * F.col("all_pages"))
    each = blocks.select("page_id", "host", F.explode("blocks").alias("block"))
    found = each.join(template, ["host", "block"], "left_semi").groupBy("page_id").agg(F.collect_set("block").alias("template"))
    text = pages.join(found, "page_id", "left").select("page_id", "url", _text("html", "template").alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))
