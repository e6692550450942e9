"""Spelling variants against groups found with plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from playmetrics.llm import spelling


def _near_words(words) -> dict:
    """Near words of each word, through the texts that stay when one letter is masked or left out."""
    masked, near = defaultdict(set), {w: set() for w in words}
    for w in words:
        for i in range(len(w)):
            masked[w[:i] + "*" + w[i + 1:]].add(w)
            shorter = w[:i] + w[i + 1:]
            if shorter in near:
                near[w].add(shorter)
                near[shorter].add(w)
    for alike in masked.values():
        for w in alike:
            near[w] |= alike - {w}
    return near


def plain_groups(texts) -> dict:
    """Word to (form, root, n, number of near words, form's n), from plain dictionaries."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = Counter(w.translate(lower) for text in texts
                    for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: c for w, c in found.items() if len(w) >= 5 and c >= 3}
    near = _near_words(n)
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def _texts() -> list:
    """Made-up words with made-up misspellings, among odd texts."""
    rng = random.Random(4)
    words = ["balloon", "balloons", "baloon", "élanger", "Élanger", "elanger", "abcde", "abcdf",
             "abcdef", "bbcde", "aaaaa", "aaaaaa", "aaaaaaa", "kitchen", "kitchan", "kit", "sitchen",
             "q" * 80, "q" * 81, "q" * 79 + "r"]
    weights = [rng.randint(1, 60) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=40)) + rng.choice(["", ".", "\n", "ÿ"])
             for _ in range(60)]
    return [*texts, None, "", " 12 \n", "KITCHEN-kitchen×Balloon÷balloon", texts[0], texts[0]]


@pytest.mark.parametrize("blocks", [spelling.FILTER_BLOCKS, 66])
def test_groups_of_odd_texts(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", blocks)  # 66: three passes over the vocabulary
    texts = _texts()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.variant_groups(docs).collect()}
    assert found == plain_groups(texts)


def test_groups_of_whole_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = {r["word"]: tuple(r)[1:] for r in spelling.variant_groups(docs).collect()}
    assert found == plain_groups([r[0] for r in docs.select("text").collect()])


def test_no_words(spark):
    for rows in ([], [(None,), ("a b c",)]):
        assert spelling.variant_groups(spark.createDataFrame(rows, "text string")).isEmpty()
