"""Parse chart rows from fetched HTML pages.

Parsing a row requires matching nested `div` tags and decoding arbitrary HTML entities. Spark's
regular expressions can do neither, so each page is parsed by a small Arrow UDF.
"""

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode, size

# Selectors for the chart site: the id of the wrapper div and the class of each row's div.
WRAPPER_ID = "main-wrapper"
ROW_CLASS = "o-chart-results-list-row-container"

_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_ANY_TAG = re.compile(rf"</?[A-Za-z]{_TAG_REST}>")
_TAGS = {
    name: re.compile(rf"<(/?){name}(?=[\s/>])({_TAG_REST})>", re.IGNORECASE)
    for name in ("div", "main", "h3", "span")
}
_NOT_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)[\s>].*?(?:</\1\s*>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""")
_ROWS_TYPE = pa.list_(pa.struct([("song", pa.string()), ("artist", pa.string())]))


class _Element(NamedTuple):
    """The start and end offsets of an HTML element's content, and the attributes of its opening tag."""

    start: int
    end: int
    attributes: str = ""


def _find_elements(page: str, tag_name: str) -> list[_Element]:
    """Find all `tag_name` elements in one pass, in document order. Unclosed elements extend to the end of the page."""
    elements, open_stack = [], []
    for tag in _TAGS[tag_name].finditer(page):
        if not tag[1]:
            elements.append([tag.end(), len(page), tag[2]])
            open_stack.append(elements[-1])
        elif open_stack:
            open_stack.pop()[1] = tag.start()
    return list(map(_Element._make, elements))


def _elements_within(parent: _Element, elements: list[_Element]) -> Iterator[_Element]:
    """Yield the `elements` that start inside `parent`, truncated to its end offset."""
    for index in range(
        bisect_right(elements, parent.start, key=attrgetter("start")), len(elements)
    ):
        start, end, attributes = elements[index]
        if start > parent.end:
            return
        yield _Element(start, min(end, parent.end), attributes)


def _get_attribute(attributes: str, name: str) -> str:
    return next(
        (
            "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
            if key.lower() == name
        ),
        "",
    )


def _is_row(attributes: str) -> bool:
    return (
        ROW_CLASS in attributes
        and ROW_CLASS in _get_attribute(attributes, "class").split()
    )


def _parse_page_rows(raw_html: str) -> list[tuple[str | None, str | None]]:
    page = _NOT_MARKUP.sub("", raw_html)
    empty = _Element(0, 0)
    divs, mains, headings, spans = (
        _find_elements(page, tag_name) for tag_name in _TAGS
    )

    def extract_text(row: _Element, elements: list[_Element], index: int) -> str | None:
        element = next(islice(_elements_within(row, elements), index, None), None)
        return (
            element
            and html.unescape(
                _ANY_TAG.sub("", page[element.start : element.end])
            ).strip()
        )

    wrapper = next(
        (div for div in divs if _get_attribute(div.attributes, "id") == WRAPPER_ID),
        empty,
    )
    rows = (
        div
        for div in _elements_within(next(_elements_within(wrapper, mains), empty), divs)
        if _is_row(div.attributes)
    )
    return [
        (extract_text(row, headings, 0), extract_text(row, spans, 1)) for row in rows
    ]


def _parse_page_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        (_parse_page_rows(page.as_py() or "") for page in pages), _ROWS_TYPE
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with `entries`, a possibly empty array of songs and artists in document order.

    The song is taken from a row's first `h3` and the artist from its second `span`, even if that span is a badge.
    """
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every downstream filter.
    parse_udf = arrow_udf(
        _parse_page_batch, "array<struct<song: string, artist: string>>"
    ).asNondeterministic()
    return pages.withColumn("entries", parse_udf("html")).drop("html")


def ranked_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per entry. `chart_rank` is the 1-based position, not the displayed rank."""
    exploded_df = parsed_df.select(
        "*", posexplode("entries").alias("position", "entry")
    )
    page_columns = [column for column in parsed_df.columns if column != "entries"]
    return exploded_df.select(
        *page_columns,
        (col("position") + 1).alias("chart_rank"),
        "entry.song",
        "entry.artist",
    )


def rowless_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages with no chart entries, such as error pages, which need to be refetched."""
    return parsed_df.filter(size("entries") == 0).drop("entries")


def extract_chart_rows(pages: DataFrame) -> DataFrame:
    """Extract `chart_rank`, `song` and `artist` for each chart row, keeping the page's other columns."""
    return ranked_entries(parse_pages(pages))
