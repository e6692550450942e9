"""A small made-up corpus with odd rows: null and empty texts, repeats, a very long text."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size string"


def corpus() -> list[tuple]:
    """Invented prose in two 'languages'; the last columns clash with names operators use."""
    rng = random.Random(5)
    words = {"aa": ["kora", "miluna", "tesso", "vanika", "ruel", "dopari", "asha", "benolu"],
             "zz": ["schrund", "klopfer", "zwick", "drangt", "pfost", "grumbel", "knirsch", "wutz"]}
    rows = []
    for i in range(60):
        lang = "aa" if i % 3 else "zz"
        text = ". ".join(" ".join(rng.choices(words[lang], k=9)) for _ in range(rng.randint(1, 14)))
        rows.append((i, text + ".", lang, f"s{i % 4}", len(text), 7, "x"))
    long_text = rows[1][1] + " " + " ".join(rng.choices(words["aa"], k=30_000))
    rows += [(60, None, None, None, None, None, None), (61, "", "aa", "s1", 0, 1, ""),
             (62, " \n\t ", None, "s1", 4, 1, ""), (63, "12 34 !!", "aa", None, 8, 1, ""),
             (64, long_text, "aa", "s2", len(long_text), 1, ""),
             (65, rows[5][1], "aa", "s0", 1, 1, ""), (66, rows[5][1] + " kora", "aa", "s0", 1, 1, "")]
    return rows


@pytest.fixture(scope="session")
def rows():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
