"""Personal data: rules against plain expressions, the random field against all sets of spans."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import pytest

from playmetrics.llm import personal_data, queries


def _luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
               for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_spans(text):
    """The standard forms by one expression each, filtered afterwards."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])
    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, right) in enumerate(tests)
                  for m in re.finditer(pattern, text) if right(m))


def _card(rng, size=16):
    start = "".join(rng.choices("0123456789", k=size - 1))
    return next(start + d for d in "0123456789" if _luhn(start + d))


def test_rules_find_what_plain_expressions_find():
    rng = random.Random(6)
    # Made-up pieces of addresses and numbers.
    parts = ["ana", "@", ".", "x-y", "host.example", "1", "25", "255", "256", "007", "+", "-", " ", "(",
             ")", "é", "\n", "+4", "1.2.3", "4000 0000", "@@", "9.9.9.9"]
    for i in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12))) + (_card(rng) if i % 3 else "")
        assert personal_data.rule_spans(text) == plain_spans(text), text


def test_best_and_likely_spans_equal_all_sets_of_spans():
    rng = random.Random(9)
    for _ in range(200):
        spans = sorted({(a := rng.randint(0, 8), a + rng.randint(1, 5)) for _ in range(rng.randint(1, 7))})
        begin, end = map(list, zip(*spans))
        score = [rng.uniform(-2, 3) for _ in spans]
        sets = [c for n in range(len(spans) + 1) for c in itertools.combinations(range(len(spans)), n)
                if all(end[i] <= begin[j] or end[j] <= begin[i] for i, j in itertools.combinations(c, 2))]
        totals = [sum(score[i] for i in c) for c in sets]
        assert sum(score[i] for i in personal_data.best_spans(begin, end, score)) == pytest.approx(
            max(totals))
        whole = sum(map(math.exp, totals))
        chances = personal_data.span_chances(begin, end, score)
        for i in range(len(spans)):
            assert chances[i] == pytest.approx(
                sum(math.exp(t) for c, t in zip(sets, totals) if i in c) / whole)


def _documents():
    """Made-up texts: half hold data in standard forms, some in others, the rest nothing."""
    rng, rows, planted, hidden = random.Random(2), [], {}, set()
    filler = "the plan for spring was ready in 1998 and took 12 weeks or 3 months.".split()

    def phone():
        return rng.randint(200, 999), rng.randint(200, 999), rng.randint(1000, 9999)
    for i in range(600):
        words = rng.choices(filler, k=20)
        forms = ["a.%d@mail.example.com" % i, ".".join(str(rng.randint(1, 255)) for _ in range(4)),
                 _card(rng), "+1 (%d) %d-%d" % phone()]
        if i % 2:
            planted[i] = rng.choice(forms)
        elif i % 20 == 0:
            card = _card(rng)
            hidden.add(i)
            planted[i] = rng.choice(["(%d) %d-%d" % phone(), "%d-%d-%d" % phone(),
                                    ".".join(card[j:j + 4] for j in (0, 4, 8, 12))])
        if i in planted:
            words.insert(rng.randint(0, 20), planted[i])
        rows.append((i, "é " + " ".join(words), "x"))
    return rows, planted, hidden


def test_random_field_adds_other_forms_and_leaves_clean_texts_alone(spark):
    rows, planted, hidden = _documents()
    rows += [(600, None, "x"), (601, "", "x"), (602, "7" * 3_000 + "@" * 3_000, "x"),
             (603, "1-" * 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    model = personal_data.fit(docs)
    found = {r["doc_id"]: r["spans"] for r in personal_data.find(docs, model).collect()}
    texts = {r[0]: r[1] or "" for r in rows}
    right = 0
    for i, text in texts.items():
        ruled = [(s["start"], personal_data.KINDS.index(s["kind"]), s["end"])
                 for s in found[i] if s["by_rule"]]
        added = [text[s["start"]:s["end"]] for s in found[i] if not s["by_rule"]]
        assert ruled == plain_spans(text)
        # A number beside a card or phone can break the standard form, but is no part of it.
        assert set(added) <= {planted.get(i)}, (i, added)
        right += i in hidden and len(added) == 1
    assert right >= 0.9 * len(hidden)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = personal_data.fit(docs)
    assert model is None and personal_data.find(docs, model).isEmpty()
    one = spark.createDataFrame([(1, "10.0.0.1")], docs.schema)
    assert [s["kind"] for s in personal_data.find(one, None).first()["spans"]] == ["ip"]


def test_query_over_documents(spark, data_dir):
    root = f"{data_dir}/odd"
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read(spark, root, "documents").collect()}
    for row in queries.personal_data_spans(spark, root).collect():
        plain = plain_spans(texts[row["doc_id"]])
        named = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in plain)
        assert row["base_sha256"] == hashlib.sha256(named.encode()).hexdigest()
        assert [row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]] == [
            sum(k == kind for _, k, _ in plain) for kind in range(4)]
        assert set(filter(None, named.split(","))) <= set(row["spans"].split(","))
