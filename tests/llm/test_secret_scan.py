"""Tests for the secret scan against Python regular expressions and held-out strings.

All credentials are synthetic.
"""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pytest

from chartverse.llm import jobs
from tests.llm.corpus import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import assert_same_rows, executed_plans

RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
PIECES = [
    "Token",
    "secret",
    "API_KEY",
    "pa\N{LATIN SMALL LETTER LONG S}swd",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "🎵",
    "é",
]
PIECES += [
    "password = ",
    "AKIA",
    "MADEUP0",
    "AKIAMADEUP0FOR0",
    "0123abcd",
    "deadbeefdeadbee",
    "x.y-z",
]
IDENTIFIERS = [
    "internationalisation",
    "getElementsByClassName",
    "AbstractSingletonFactoryBean",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "usr/local/share/documents",
    "state-of-the-art-results",
    "Donaudampfschifffahrtsgesellschaft",
]


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), priority, f"{rule}:{match.start()}:{match.end()}")
        for priority, (rule, (pattern, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_job_matches_reference_regexes_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(PIECES, k=30))) for n in range(100, 400)),
    ]
    rows.append((400, "🎵 0123456789abcdef " * 5000))
    data_dir = write_corpus(tmp_path, documents=documents(spark, rows).toArrow())
    with executed_plans(spark) as plans:
        actual = jobs.secret_spans(spark, data_dir).collect()
    assert not re.search("Python|Arrow|Pandas", " ".join(plans))

    def summarise_spans(spans: list[str]) -> tuple:
        counts = (sum(span.startswith(rule) for span in spans) for rule in RULES)
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest(), spans

    assert_same_rows(
        (
            (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
            for row in actual
        ),
        [
            (doc_id, *summarise_spans(reference_spans(text or "")))
            for doc_id, text, *_ in rows
        ],
    )
    assert np.sum([row[1:4] for row in actual], axis=0).min() > 20


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.secret_spans(
            spark, write_corpus(tmp_path, documents=documents(spark, []).toArrow())
        ).collect()
        == []
    )
