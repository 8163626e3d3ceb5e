"""A small, complete set of input tables covering edge cases. All names and texts are synthetic."""

import random
from datetime import date, datetime, timedelta

from chartverse.sources.chart_pages import ROW_CLASS

HEADER = ",song,artist,rank,date\n"


def week(offset: int) -> date:
    """Return the Saturday `offset` weeks after the last Saturday of the 1960s."""
    return date(1969, 12, 27) + timedelta(weeks=offset)


def hour(offset: int) -> datetime:
    return datetime(2022, 5, 1) + timedelta(hours=offset)


def chart_row(song: str, artist: str) -> str:
    return f'<div class="{ROW_CLASS}"><span>9</span><div><h3>{song}</h3></div><span>{artist}</span></div>'


def chart_page(*rows: str) -> str:
    return f'<html><body><div id="main-wrapper"><main>{"".join(rows)}</main></div></body></html>'


def _chart_entries() -> list[tuple]:
    rows = [
        (1, 0, 7, "Tin Roof", "Ann Lee Featuring Bo", 0),
        (1, 0, 1, "Low Road", "Cy X Bo", 0),
        (1, 0, 1, "Low Road", "Cy X Bo", 0),
        (1, 1, 2, "TIN ROOF", "\u00a0ANN LEE Duet With Bo", 0),
        (1, 1, 1, "low road", "Di & Ed", 0),
        (1, 2, 1, "Early Load", "Cy", 0),
        (1, 2, 1, None, "Cy", 1),
        (1, 2, 1, "Late Load", None, 1),
        (1, 2, 1, "Late Load", "Cy", 1),
        (1, 5, 1, None, "Cy", 0),
        (1, 6, 1, None, "Cy", 0),
        (1, 7, 1, "Low Road", "NEW", 0),
        (1, 7, 0, "Comeback", "RE-\nENTRY", 0),
        (1, 8, -3, "", "Featuring Bo", 0),
        (2, 0, 1, "a-b", "c", 0),
        (2, 600, 3, "a", "b-c", 0),
        (2, 600, 4, "p-q", "r", 0),
        (2, 600, 5, "p", "q-r", 0),
        (2, 601, 1, "ÉTÉ 🎵", "Ann With X Bo", 0),
        (2, 601, 2, " padded ", "The\nLongs", 0),
        (2, 601, 3, "ＡＢ", "Ｚed", 0),
        (2, 601, 4, "ＡＢ", "🎵", 0),
    ]
    rows += [
        (3, 1200 + n % 3, n + 1, f"Song {n}", f"Act {n % 5}", 0) for n in range(24)
    ]
    return [
        (chart, week(weeks), rank, song, artist, hour(hours))
        for chart, weeks, rank, song, artist, hours in rows
    ]


def _chart_files() -> list[tuple]:
    # The malformed records are intentional.
    csv_by_path = {
        f"a/CHARTS_{week(0)}.csv": f'{HEADER}0,"Tin, ""Roof""",Ann,1,{week(0)}\n1,Null,,2,{week(0)}\n',
        f"b/CHARTS_{week(0)}.csv": f'{HEADER}0,Low Road,Cy,1,{week(0)}\r\n\r\n1,"two\r\nlines","",2,{week(0)}',
        f"CHARTS_{week(-60)}.csv": f'\n\n{HEADER}0,Tin Roof,Ann Lee,"1","{week(-60)}"\n,\\,  ,000,{week(-60)}\n',
        f"a/CHARTS_{week(3)} (1).csv": f'{HEADER}0,a,b,n/a,{week(3)}\n1,a,b,2,1970-02-30\n2,a,b\n3,"cut',
        f"a/CHARTS_{week(4)}.csv": f'{HEADER}0,a"b,c,1,{week(4)}\n1,"a"b,c,2,{week(4)}\n2,a,b,3,{week(4)},x\n \n',
        "a/CHARTS_1970-02-30.csv": f"{HEADER}0,a,b,1234567890,{week(9)}\n1,a,b,1,0000-01-01\n2,a,b,+1,{week(9)}",
        f"a/CHARTS_{week(10)}.csv": None,
        f"a/CHARTS_{week(11)}.csv\n": HEADER,
        "CHARTS/notes.txt": f"anything\n0,New Song,Flo With Gus,3,{week(12)}\n0,New Song,Flo With Gus,3,{week(12)}",
        f"a/charts_{week(13)}.csv": f"{HEADER}0,a,b,1,{week(13)}\n",
    }
    return [(path, 1, hour(0), text) for path, text in csv_by_path.items()]


def _chart_pages() -> list[tuple]:
    pages = [
        (1, week(20), 0, chart_page(chart_row("Old", "Ann"), chart_row("Older", "Bo"))),
        (1, week(20), 1, chart_page(chart_row("Tied", "Ann"))),
        (
            1,
            week(20),
            1,
            chart_page(
                chart_row('"Quoted", too', "RE-\r\nENTRY"), chart_row("", "\\N")
            ),
        ),
        (1, week(20), 2, chart_page()),
        (
            4,
            week(20),
            0,
            chart_page(
                f'<div class="{ROW_CLASS}"></div>', chart_row("null", "Flo &amp; Gus")
            ),
        ),
        (1, week(21), 0, None),
        (1, week(0), 0, chart_page(chart_row("Loaded Already", "Ann"))),
        (1, week(10), 0, chart_page(chart_row("Saved Already", "Ann"))),
        (
            1,
            week(22) + timedelta(days=1),
            0,
            chart_page(chart_row("On A Sunday", "Ann")),
        ),
        (1, date(2022, 4, 30), 0, chart_page(chart_row("Too New", "Ann"))),
        (1, date(1958, 12, 27), 0, chart_page(chart_row("First Week", "Ann"))),
        (1, date(1958, 12, 20), 0, chart_page(chart_row("Too Old", "Ann"))),
    ]
    return [
        (page_id, chart, day, hour(hours), html)
        for page_id, (chart, day, hours, html) in enumerate(pages)
    ]


def _artist_tags() -> list[tuple]:
    base_tags = [
        ("ann lee", "f"),
        ("\u00a0ann lee ", "f"),
        ("Ann Lee", "m"),
        ("cy", "m"),
        ("cy", "f"),
        ("c", None),
    ]
    base_tags += [
        ("act 0", "m"),
        ("act 0", "f"),
        ("act 1", "d"),
        ("act 2", "m"),
        (None, "m"),
        (" ", ""),
    ]
    overrides = [
        ("act 0", "d"),
        ("act 1", None),
        ("act 2", "f"),
        ("act 2", "m"),
        ("act 2", "d"),
        ("b-c", "f"),
    ]
    return [(*tag, 1960, False) for tag in base_tags] + [
        (*tag, None, True) for tag in overrides
    ]


def _lyric_hits() -> list[tuple]:
    hits = [
        (
            1,
            " LOW ROAD\u00a0",
            "Di & Ed",
            "Heading[Verse\n1]\nOne [two\r\n\n3Embed and12[x]Embed Embed",
            1,
        ),
        (
            1,
            " LOW ROAD\u00a0",
            "Di & Ed",
            "Heading[Verse\n1]\nOne [two\r\n\n3Embed and12[x]Embed Embed",
            1,
        ),
        (2, "low road", "di & ed", "Heading\nsame time, higher id [open", 1),
        (3, "low road", "di & ed", None, 0),
        (4, "p", "q-r", "only a heading", 3),
        (5, "p-q", "r", "Heading\nlater", 4),
        (6, "Tin Roof", "Ann Lee", "", 0),
        (7, "Tin Roof", "Ann Lee", "\n", 0),
        (8, None, "Ann Lee", "Heading\nno title", 0),
        (9, "padded", "thelongs", "Heading\nthe chart title keeps its spaces", 0),
        (10, "Song 23", "Act 3", None, 0),
        (11, "Song 22", None, None, 0),
    ]
    return [(*hit, hour(hours)) for *hit, hours in hits]


def _stored_lyrics(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "song not found",
        "Song not found",
        "",
        "?!...",
        "null",
        "\\N",
        " x" * 998,
        " x" * 999,
        "\n\na\n\n\nb\n\n\n\nc\r\n\r\nd\n",
        "\n\n".join("ab" * 10),
        "\n\n".join("a" * 19),
        "\n".join("l" * 50) + "\n\n" + "\n".join("m" * 49),
        " ".join("w" * 100) + "\n" + " ".join("v" * 99),
        'Embedded <s> em-bed "replace" EMBED',
    ]
    texts += [" ".join(f"w{rng.randrange(1500)}" for _ in range(700)) for _ in range(5)]
    lyrics_by_song = {
        "tin roof-ann lee": "Don't go,\nstay!\n\nHomeEmbed",
        "a-b-c": "it’s\u00a0ÉTÉ\t\u2005nan  🎵 ＆\nw1 w2",
        "not in the catalog": "lost words w3",
    }
    return [(f"song {n}-act {n % 5}", text) for n, text in enumerate(texts)] + list(
        lyrics_by_song.items()
    )


def _song_tokens(rng: random.Random) -> list[tuple]:
    words = [
        "<l>",
        "<s>",
        "<e>",
        "replace",
        "<e>ded",
        "null",
        "",
        "＆",
        "🎵",
        None,
        *(f"w{n}" for n in range(20)),
    ]
    weights = [8, 2, 1, 3, 1, 1, 1, 1, 1, 1, *(20 / (n + 1) for n in range(20))]
    positions = {
        f"song {n}-act {n % 5}": range(rng.randrange(2, 400)) for n in range(22)
    }
    positions["one song with half of all rows"] = range(5000)
    positions["far apart"] = [
        -(2**31),
        -1,
        0,
        4095,
        4096,
        9000,
        20_000,
        30_000,
        2**31 - 1,
    ]
    songs = {
        song: dict(zip(indices, rng.choices(words, weights, k=len(indices))))
        for song, indices in positions.items()
    }
    songs["far apart"] |= {
        -(2**31): None,
        9000: None,
        20_000: "w1",
        30_000: "w2",
        2**31 - 1: "only last",
    }
    songs |= {
        "only nulls": {0: None, 5000: None},
        "ｚ": {3: "alone"},
        "🎵": {0: "W0", 1: "w0"},
    }
    rows = []
    for song, tokens in songs.items():
        decade = rng.choice([1960, 1990, 1990])
        gender = rng.choice(["m", "f", None])
        for token_num, token in tokens.items():
            metadata = (
                (2020, "d", None)
                if rng.random() < 0.05
                else (decade, gender, song[-5:])
            )
            rows.append(
                (song, metadata[0], decade, *metadata[1:], song, token_num, token)
            )
    rng.shuffle(rows)
    return rows


def _word_vectors(rng: random.Random) -> list[tuple]:
    vectors = {
        f"w{n}": [rng.gauss(0, 1) for _ in range(25)]
        for n in [*range(18), *range(20, 1500, 6)]
    }
    # Add far more vectors with the same direction than the number of nearest neighbours per word.
    vectors |= {
        f"unsung{n}": [2 * value for value in vectors["w998"]] for n in range(120)
    }
    vectors |= {
        "w2": [0.0] * 25,
        "w4": vectors["w3"],
        "🎵": vectors["w3"],
        "＆": vectors["w3"],
        "<l>": vectors["w5"],
    }
    return list(vectors.items())


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    terms = [
        "<l>",
        "<e>",
        "null",
        "nan",
        "1e3",
        "",
        ' "a",\nb ',
        "＆",
        "🎵",
        *(f"w{n}" for n in range(15)),
    ]
    weights = [
        (topic, term, rng.choice([0.025, 1.0, 9.0, 1e6]))
        for topic in (-1, 2, 10)
        for term in terms
    ]
    labels = {
        "roads": 2,
        "rivers": 2,
        "rain": 10,
        "unknown topic": 99,
        "foreign": 2**40,
    }
    start_tokens = ["w0", "w0", "W1", None, "<l>", "only last", "w2", "w4", "", "w19"]
    prompts = [
        (token, label)
        for token in start_tokens
        for label in (*labels, "Roads", None)
        if rng.random() < 0.4
    ]
    return {
        "chart_entries": _chart_entries(),
        "chart_files": _chart_files(),
        "chart_pages": _chart_pages(),
        "artist_tags": _artist_tags(),
        "lyric_hits": _lyric_hits(),
        "stored_lyrics": _stored_lyrics(rng),
        "song_tokens": _song_tokens(rng),
        "word_vectors": _word_vectors(rng),
        "pos_lexicon": [
            ("dont", "VB"),
            ("été", "NNP"),
            ("Home", "RB"),
            ("", "SYM"),
            ("null", "NN"),
        ],
        "topic_terms": [row for row in weights if rng.random() < 0.8]
        + [(2**40, "in no song", 3.0)],
        "topic_labels": list(labels.items()),
        "prompts": [(index - 3, *prompt) for index, prompt in enumerate(prompts)],
    }
