"""Main text extraction from web pages by removing each site's template.

Every element's subtree is hashed, and Spark counts the hashes per host. Subtrees that recur on many of a host's
pages form its template and are removed. Pages with the same article are counted once, so that duplicates do not
cause the article to be classified as template.

Frequency cannot identify boilerplate that varies by page, such as reader comments, or any on a host with few
pages. `page_article` therefore also drops elements marked up as boilerplate and everything outside the article.
"""

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from chartverse.llm.characters import chunked_udf, to_strings
from chartverse.llm.documents import with_struct_fields
from chartverse.llm.page_article import extract_page_text
from chartverse.llm.page_outline import Outline, digest, outline
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import store_large_rows

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree must appear on at least `min_pages` of its host's pages and on at least the fraction `min_share`.
    Articles quote and repeat each other, so prose within an article must reach the fraction `prose_share`.
    """

    min_pages: int = 3
    min_share: float = 0.05
    prose_share: float = 0.9


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST, 1)), lit(""))


def _parse_outlines(htmls: pa.Array) -> pa.Array:
    pages = [outline(html) for html in to_strings(htmls)]
    subtrees = [
        sorted({elem.digest for elem in page.elements if elem.first < elem.end})
        for page in pages
    ]
    columns = [
        pa.array([page.dumps() for page in pages]),
        pa.array(
            [digest(extract_page_text(page, {}, 1.0)[0]) for page in pages], pa.int64()
        ),
        pa.array(subtrees, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, ["outline", "article", "subtrees"])


def detect_site_templates(outlines: DataFrame, rule: TemplateRule) -> Sized:
    """Compute each host's `template` and `shares` from pages with a `host` and `article` and `subtrees` hashes.

    A template has at most 1 / `min_share` times as many subtrees as the host's average page, regardless of page count.
    """
    articles = (
        outlines.dropna(subset="host")
        .groupBy("host", "article")
        .agg(F.min("subtrees").alias("subtrees"))
    )
    hosts = (
        articles.groupBy("host")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= rule.min_pages)
    )
    counts = (
        articles.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    candidates = skew_safe_join(
        counts.filter(col("count") >= rule.min_pages), measure(hosts), ["host"]
    )
    frequent = candidates.withColumn("share", col("count") / col("n_pages")).filter(
        col("share") >= rule.min_share
    )
    templates = frequent.groupBy("host").agg(
        collect_list(struct("subtree", "share")).alias("listed")
    )
    return measure(
        templates.selectExpr(
            "host", "listed.subtree AS template", "listed.share AS shares"
        )
    )


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract the main text from pages with `url` and `html` columns.

    Replaces `html` with `text` and `n_template_blocks`, the number of template blocks removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null or empty HTML and pages without an article yield empty text. A page without a host has no template.
    Every row is returned, including duplicates; if two articles have equal weight, the first is used. Other
    columns are preserved unless they share a name with an output column, and empty input yields empty output.
    Each page is parsed whole, using about 20 times its size in memory. Everything after an unterminated tag or
    comment is ignored.
    """
    host, parsed, template, shares = (
        f"{name}_{uuid.uuid4().hex}" for name in ("host", "page", "template", "shares")
    )
    parse_udf = chunked_udf(
        _parse_outlines,
        "struct<outline: string, article: bigint, subtrees: array<bigint>>",
    )
    parsed_pages = pages.withColumns(
        {host: extract_host(col("url")), parsed: parse_udf("html")}
    ).drop("html")
    parsed_pages = store_large_rows(parsed_pages, "outlines")
    templates = detect_site_templates(
        parsed_pages.select(col(host).alias("host"), f"{parsed}.*"), rule
    )
    templates = templates.reshaped(templates.frame.toDF(host, template, shares))

    def extract_batch(
        outlines: pa.Array, subtrees: pa.Array, subtree_shares: pa.Array
    ) -> pa.Array:
        results = []
        for page, *lists in zip(outlines.to_pylist(), subtrees, subtree_shares):
            share_by_subtree = dict(
                zip(
                    *(
                        values.values.to_numpy().tolist()
                        for values in lists
                        if values.is_valid
                    )
                )
            )
            results.append(
                extract_page_text(
                    Outline.loads(page), share_by_subtree, rule.prose_share
                )
            )
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
        )

    text_udf = chunked_udf(
        extract_batch, "struct<text: string, n_template_blocks: bigint>"
    )
    joined = skew_safe_join(parsed_pages, templates, [host], "left")
    texts = with_struct_fields(
        joined,
        text_udf(f"{parsed}.outline", template, shares),
        ["text", "n_template_blocks"],
    )
    return texts.drop(host, parsed, template, shares)
