"""Tests for main-text extraction on pages built around known articles. All pages and sites are synthetic."""

import html
import random
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartverse.llm import jobs
from chartverse.llm.html_extraction import (
    TemplateRule,
    extract_main_text,
    detect_site_templates,
)
from chartverse.llm.page_article import extract_page_text
from chartverse.llm.page_outline import Outline, outline
from chartverse.sources.tables import small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def pages(spark, rows):
    return small_table(
        spark, list(rows), "page_id bigint, url string, html string"
    ).repartition(2)


def alone(page: str) -> str:
    return extract_page_text(outline(page), {}, 1.0)[0]


def article_texts(seed: int) -> list[str]:
    return [random_text(seed * 10 + part, 30) for part in range(3)]


def paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def unlabeled_template_page(page_id: int, body: str) -> str:
    """Build a page whose banner, offer and footer are detectable as boilerplate only by repeating across pages."""
    offer = (
        f"<div data-slot={page_id}><span>Offer {page_id % 3} of the week</span></div>"
    )
    return f"<div>Welcome to our site</div>{offer}{body}<p>All rights reserved.</p>"


def site_rows() -> tuple[list[tuple], list[tuple]]:
    urls = [
        "https://one.example/{}",
        "http://user@ONE.example:80/?page={}",
        "one.example/{}",
    ]
    rows = [
        (
            n,
            urls[n % 3].format(n),
            unlabeled_template_page(n, paragraphs(article_texts(n))),
        )
        for n in range(12)
    ]
    expected = [(n, "\n\n".join(article_texts(n)), 3) for n in range(12)]
    # Pages with a different or missing host have no known template, so the same lines are kept.
    for n, url in [(12, "https://two.example/"), (13, None), (14, None), (15, None)]:
        rows.append((n, url, unlabeled_template_page(n, paragraphs(article_texts(n)))))
        lines = [
            "Welcome to our site",
            f"Offer {n % 3} of the week",
            *article_texts(n),
            "All rights reserved.",
        ]
        expected.append((n, "\n\n".join(lines), 0))
    return rows, expected


def test_removes_template_blocks_per_host(spark):
    rows, expected = site_rows()
    assert_same_rows(extract_main_text(pages(spark, rows)).drop("url"), expected)


def test_templates_too_large_to_broadcast(spark, at_scale):
    rows, expected = site_rows()
    assert_same_rows(extract_main_text(pages(spark, rows)).drop("url"), expected)


def test_duplicates_near_duplicates_and_quotes_are_not_templates(spark):
    quote = random_text(999, 60)
    articles = [("big", article_texts(0))] * 20 + [
        ("big", article_texts(n) + [quote] * (n % 2)) for n in range(1, 11)
    ]
    articles += [("mirror", article_texts(50))] * 5 + [
        ("drafts", [*article_texts(60), f"Draft {n}"]) for n in range(5)
    ]
    share_link = "<div><a href=/s>Tell a friend</a></div>"
    bodies = [
        (host, f"<article>{paragraphs(texts)}{share_link * (host == 'big')}</article>")
        for host, texts in articles
    ]
    rows = [
        (n, f"//{host}.example/{n}", unlabeled_template_page(n, body))
        for n, (host, body) in enumerate(bodies)
    ]
    expected = [(n, "\n\n".join(texts)) for n, (_, texts) in enumerate(articles)]
    assert_same_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


LAYOUTS = [
    "<header>{menu}</header>{notice}<main><article>{title}{body}</article>{remarks}</main><aside>{side}</aside>{foot}",
    "{notice}{menu}<main><div class=a1>{title}{body}</div>{remarks}<div class=a2>{side}</div></main>{foot}",
    "{menu}<div class=b><div class=c>{side}</div><div class=d>{title}<div class=e>{body}</div>{remarks}</div></div>",
    "{menu}<div><div>{title}{body}</div>{remarks}<div>{side}</div></div>{foot}{notice}",
    "<table><tr><td>{menu}<td>{title}{body}{remarks}<td>{side}</table>{foot}",
    "{notice}{menu}{title}{body}{remarks}{foot}",
    "{menu}<article>{title}<div class=g><div>Listen to this story</div>{body}{more}</div></article>{remarks}",
    "{menu}<div class=h><div class=i>{title}{more}</div><div class=j>{body}</div></div>{remarks}{foot}",
]


def page_with_boilerplate(site_id: int, page_id: int) -> tuple[str, str]:
    """Return the HTML of a page with uninformative class names, and its expected article text."""
    rng = random.Random(1000 * site_id + page_id)

    def make_text(min_words: int, max_words: int) -> str:
        return random_text(rng.getrandbits(40), rng.randint(min_words, max_words))

    def render_links(texts: list[str]) -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href='/{page_id}'>{text}</a>" for text in texts)
            + "</ul>"
        )

    block_formats = ["<p>{}</p>"] * 5 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
        "<pre>{}</pre>",
    ]
    title, texts = make_text(3, 9), [make_text(4, 70) for _ in range(rng.randint(1, 9))]
    texts += [make_text(60, 70)] * ("{more}" in LAYOUTS[site_id])
    body = [rng.choice(block_formats).format(text) for text in texts]
    body.insert(
        rng.randint(1, len(body)),
        f"<div class=x><div>Advertisement</div><p>{make_text(5, 20)}</p></div>",
    )
    comments = (
        f"<div class=r><b>{make_text(1, 1)}</b> wrote:<p>{make_text(5, 90)}</p></div>"
        for _ in range(rng.randrange(5))
    )
    parts = {
        "menu": f"<div>{render_links(random_text(site_id, 6).split())}</div>",
        "notice": f"<div class=n><p>{random_text(site_id + 50, 35)}</p></div>",
        "side": f"<h3>Most read</h3>{render_links([make_text(3, 8) for _ in range(4)])}<p>{make_text(10, 40)}</p>",
        "remarks": f"<div><h3>What readers say</h3>{''.join(comments)}<form><label>Name</label></form></div>",
        "foot": f"<div class=f>&copy; Site {site_id}</div>",
        "more": f"<p>{(extra_text := make_text(30, 40))}</p>",
    }
    texts = {6: [*texts, extra_text], 7: [extra_text, *texts]}.get(site_id, texts)
    return LAYOUTS[site_id].format(
        title=f"<h1>{title}</h1>", body="".join(body), **parts
    ), "\n\n".join([title, *texts])


def test_extracts_exact_article_text_across_layouts(spark):
    cases = [
        (n, f"//site{n % 8}.example/{n}", *page_with_boilerplate(n % 8, n))
        for n in range(240)
    ]
    result = extract_main_text(pages(spark, (row[:3] for row in cases))).select(
        "page_id", "text"
    )
    assert_same_rows(result, [(n, article) for n, *_, article in cases])


def test_detected_templates_match_reference_counts(spark):
    rows = [
        (f"host {n % 3 % 2}", n % 50, [d for d in range(1, 30) if n % 50 % d == 0])
        for n in range(120)
    ]
    outlines = small_table(
        spark, rows, "host string, article bigint, subtrees array<bigint>"
    )
    distinct = {(host, article): subtrees for host, article, subtrees in rows}
    host_sizes = Counter(host for host, _ in distinct)
    counts = Counter(
        (host, subtree)
        for (host, _), subtrees in distinct.items()
        for subtree in subtrees
    )
    expected = [
        (*key, n / host_sizes[key[0]])
        for key, n in counts.items()
        if n >= 4 and n / host_sizes[key[0]] >= 0.1
    ]
    templates = detect_site_templates(
        outlines, TemplateRule(min_pages=4, min_share=0.1)
    ).frame.collect()
    assert_same_rows(
        (
            (row.host, *entry)
            for row in templates
            for entry in zip(row.template, row.shares)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a \t&amp;\n b&nbsp;&#x1F3B5;&lt;p&gt; &amp;amp;<p>c<b>d</b><br>e",
            ["a & b 🎵<p> &amp;", "cd e"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>x -->just text",
            ["just text"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>Text<footer>Tags",
            ["Title", "Text"],
        ),
        (
            "<main><article><p>Text</article><div id=comments><article><p>A far longer comment</main>",
            ["Text"],
        ),
        (
            "<article><p>One<div class=adSlot>Buy now</div><aside>See</aside><form>Name</form><p>Two",
            ["One", "Two"],
        ),
        (
            "<article><p>One <span class='ad'>Buy</span>two<p hidden>x<p style='DISPLAY: none'>y",
            ["One two"],
        ),
        (
            "<article class='tag-menu'><h2 id=comments>On</h2><pre><i class=comment># x</i></pre>",
            ["On", "# x"],
        ),
        (
            "<article><ul><li>a<li><a href=b>b</a></ul><table><tr><td>c<td>d<tr><td>e</table>f",
            [*"abcdef"],
        ),
        (
            "<form><div class=left-sidebar><h1>Title</h1><p>Text</p><nav>Home</nav></div></form>",
            ["Title", "Text"],
        ),
        (
            "<div><a href=/>Home</a></div><h1>On</h1><div class=b><p>The text</div><div>Ad</div>",
            ["On", "The text"],
        ),
        ("<div><a href=/>Home</a> <a href=/a>About</a></div><p>Text</p>", ["Text"]),
        (
            "<div class=post><header><h1>Title</h1></header>a<br>b<br> <br>c</div>",
            ["Title", "a b", "c"],
        ),
        (
            "<article><h1>On</h1><p><a href=a>Text</a><ul><li><a href=b>More</a><li><a href=c>Else</a>",
            ["On", "Text"],
        ),
        (
            "<article><h1>On</h1><p>Text</article><article><p>A far longer remark on it</article>",
            ["On", "Text"],
        ),
        (
            "<section><p>First part</section><section><p>Second</section>",
            ["First part", "Second"],
        ),
        ("<article class=a>One</article><article class=b>Two</article>", ["One"]),
        (
            "<nav>Home</nav><div class=cookie-notice>Cookies?</div><div role=contentinfo>Ours</div>",
            [],
        ),
        (
            "</div></p>a<![if x]>b<![?]>c&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";",
            ["abcA\ufffd"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_text_without_a_known_template(page, blocks):
    assert alone(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<article><p>one</br>two<br/>three", ["one two three"]),
        ("<article><p>a<div>b</div>c</p>d", [*"abcd"]),
        (
            "<b><article><h1>On</h1><p>one</b> two</p><p>three</article>",
            ["On", "one two", "three"],
        ),
        (
            "<div><article><table><tr><td>a</div><td>b</table><p>c</article></div>",
            [*"abc"],
        ),
        (
            "<a name=top><div><a href=/>Home</a></div><div class=c><h1>On</h1><p>Text",
            ["On", "Text"],
        ),
        ("<a href=/>Home<a href=/a>About</a><div><h1>On</h1><p>Text", ["On", "Text"]),
        (
            "<nav><a href=/>Home</a><article><h1>On</h1><p>The text</article><footer>Ours",
            ["On", "The text"],
        ),
        (
            "<header><h1>Site</h1><main><h1>On</h1><p>The text</main>",
            ["On", "The text"],
        ),
        (
            "<h1>On</h1><p>Text<aside><article><h1>Also</h1>A far longer teaser</article></aside>",
            ["On", "Text"],
        ),
        (
            "<article class='post comments-open'><p>Text<div class=comments>Nice",
            ["Text"],
        ),
        (
            "<article><p>a</p><amp-ad>Buy</amp-ad><p>b <x-date>c</x-date></p><comment-list>Nice",
            ["a", "b c"],
        ),
        ("<sidebar-layout><h1>On</h1><p>Text</sidebar-layout>", ["On", "Text"]),
        (
            "<article><p>Text</p><noframes><p>Sorry</p></noframes><noembed><b>Sorry</b></noembed>",
            ["Text"],
        ),
        (
            "<article><p>1 < 2, and the page is cut <a href='/mo",
            ["1 < 2, and the page is cut"],
        ),
        (
            "<P Title = 'a>b' CLASS=\"x\">a<SCRIPT>'<!--'</SCRIPT >b<script src='c'/>c<textarea></p></textarea>",
            ["abc"],
        ),
        (
            "<?xml?><p>a<svg/>b<a href=x'>c</a><i class = 'ad'>Buy</i><i hidden/>d",
            ["abcd"],
        ),
        ("<article><p>a<!-->b<!-- x --!>c<!-- never closed <p>Draft", ["abc"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_misnested_unclosed_and_custom_markup(page, blocks):
    assert alone(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece",
    ["<blockquote>x", "<ul><li>x", "<a ", "<a b='", "<!--", "</a ", "<b><p></b>"],
)
def test_extraction_time_is_not_quadratic_in_page_size(piece):
    start = time.process_time()
    alone(piece * 20_000)
    assert time.process_time() - start < 10


MARKUP = "<p> </p> <div> </div> <li> <h1> </h2> <nav> <article> <svg> <a> </a> <b> </b> <table> <td> <x-ad> <![ < & a"


@given(st.lists(st.sampled_from([*MARKUP.split(), " "])))
@settings(deadline=None)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    page = outline("".join(fragments))
    assert Outline.loads(page.dumps()) == page
    assert all(
        block == " ".join(block.split())
        for block in alone("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a.example", None),
        (2, "", ""),
        (None, "::", f"<p>{LONG_TEXT}"),
        *[(3, "a.example", "x")] * 4,
    ]
    result = extract_main_text(
        with_conflicting_columns(pages(spark, rows)).withColumnRenamed("kept", "text")
    ).collect()
    expected = [(1, ""), (2, ""), (None, LONG_TEXT), *[(3, "x")] * 4]
    assert_same_rows(((row.page_id, row.text) for row in result), expected)
    assert {
        row[name] for row in result for name in CONFLICTING_COLUMNS if name != "kept"
    } == {"extra"}
    assert extract_main_text(pages(spark, [])).collect() == []


def test_job_extracts_articles_from_generated_pages(spark, corpus_dir):
    expected = []
    for row in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    rows = jobs.page_texts(spark, corpus_dir).collect()
    assert_same_rows((row[:4] for row in rows), expected)
    assert any(row.n_template_blocks for row in rows)
