"""Reading chart pages. All pages are made up for the test."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from chartverse.plans.charts import chart_page_rows
from chartverse.sources.chart_pages import ROW_CLASS, parse_pages
from chartverse.sources.tables import small_table
from tests.awkward_tables import chart_page, chart_row
from tests.support import assert_same_rows, table_rows


class HtmlTree(HTMLParser):
    """Builds a full element tree using the standard library HTML parser."""

    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("root")]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "img", "meta"):
            self.path.append(SubElement(self.path[-1], tag, dict(attrs)))

    def handle_endtag(self, tag):
        self.path.pop()

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def reference_chart_rows(html: str | None) -> list[tuple]:
    def extract_text(row: Element, tag: str, index: int) -> str | None:
        elements = row.findall(f".//{tag}")
        return (
            "".join(elements[index].itertext()).strip()
            if index < len(elements)
            else None
        )

    divs = HtmlTree(html or "").path[0].findall(".//div[@id='main-wrapper']//main//div")
    rows = [div for div in divs if ROW_CLASS in div.get("class", "").split()]
    return [
        (rank, extract_text(row, "h3", 0), extract_text(row, "span", 1))
        for rank, row in enumerate(rows, 1)
    ]


def test_rows_match_reference_parser(spark, corpus_dir, awkward_dir):
    for data_dir in (corpus_dir, awkward_dir):
        pages = table_rows(data_dir, "chart_pages")
        expected = [
            (*page[:3], *row) for page in pages for row in reference_chart_rows(page[4])
        ]
        assert_same_rows(chart_page_rows(spark, data_dir), expected)


def test_parses_edge_case_markup(spark):
    row = chart_row("Song", "Ann")
    single_entry = [("Song", "Ann")]
    cases = {
        chart_page(
            chart_row(
                " <em>A</em> &lt;b&gt; &amp;amp; &#x2019;&eacute;&nbsp;", "a < b\n c"
            )
        ): [("A <b> &amp; ’é", "a < b\n c")],
        chart_page(
            f'<div class="{ROW_CLASS}"><span>1</span><span>NEW</span><h3>T</h3><span>Cy</span></div>'
        ): [("T", "NEW")],
        chart_page(
            f'<div class="{ROW_CLASS}"><span>1</span></div><h3>Advert</h3><span>Buy</span>'
        ): [(None, None)],
        chart_page(
            f'<div class="{ROW_CLASS}"><span>1<span>in<span>ner</span></span></span></div>'
        ): [(None, "inner")],
        chart_page(
            f"<DIV title='a > b' CLASS='x\n{ROW_CLASS}'>{'<div>' * 2000}{'</div>' * 2000}<H3>T</H3></DIV>"
        ): [("T", None)],
        chart_page(f"<div class={ROW_CLASS} alt=don't><h3>T</h3></div>"): [("T", None)],
        chart_page(
            f"<!-- {row} </main> -->", f"<script>'{row}'</script>", row
        ): single_entry,
        chart_page(
            row.replace(ROW_CLASS, f"{ROW_CLASS}-ad"),
            row.replace("class", "data-class"),
            row,
        ): single_entry,
        f"<main>{row}{row}</main>{chart_page(row)}{chart_page(row, row)}": single_entry,
        f'<div id="main-wrapper"></div><main>{row}</main>': [],
        f'<div id="main-wrapper"><main>{row}<div class="{ROW_CLASS}"><h3>Cut': [
            *single_entry,
            ("Cut", None),
        ],
        "": [],
        None: [],
    }
    parsed = parse_pages(
        small_table(spark, list(enumerate(cases)), "page_id int, html string")
    ).orderBy("page_id")
    assert [page.entries for page in parsed.collect()] == list(cases.values())


def test_parses_unclosed_rows_in_linear_time(spark):
    page = (
        '<div id="main-wrapper"><main>'
        + f'<div class="{ROW_CLASS}"><h3>T</h3>' * 50_000
    )
    parsed = parse_pages(small_table(spark, [(page,)], "html string"))
    assert parsed.selectExpr("size(entries)", "array_distinct(entries)").first() == (
        50_000,
        [("T", None)],
    )
