"""Each text operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmetrics.llm import (
    byte_bpe,
    language,
    mixing,
    ngram_join,
    quality,
    secrets,
    token_store,
    trie_lm,
)
from playmetrics.llm.ragged import Ragged, WordStore
from playmetrics.llm.succinct import EliasFano
from playmetrics.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_mix_reaches_its_targets(docs, no_docs, rows):
    out = mixing.mixed_copies(docs).toPandas()
    assert sorted(out["doc_id"]) == sorted(r[0] for r in rows)
    sizes = {r[0]: len(words(r[1])) for r in rows}
    assert all(sizes[i] == n for i, n in zip(out["doc_id"], out["size"]))
    assert out["copies"].between(0, 2).all()
    out["taken"] = out["size"] * out["copies"]
    by_source = {r[0]: r[3] for r in rows}
    for _, part in out.groupby(out["doc_id"].map(by_source).fillna("none")):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max() / 2 + 1
    again = mixing.mixed_copies(docs).toPandas()
    assert dict(zip(out["doc_id"], out["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    assert mixing.mixed_copies(no_docs).count() == 0


def test_mix_keeps_large_ids_beside_a_null_one(spark):
    ids = [None, *(2**60 + i for i in range(50))]
    docs = spark.createDataFrame([(i, "one two " * (n % 7), "a") for n, i in enumerate(ids)],
                                 "doc_id long, text string, source string")
    assert {r["doc_id"] for r in mixing.mixed_copies(docs).collect()} == set(ids)


def test_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 1, 100), ("b", 1, 1000), ("c", 1, 1000), (None, 1, 10)],
                                    "source string, docs long, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources, (5, 2, 1), 1.5, 2).collect()}
    assert found["a"] == 200 and found[None] == 20
    assert math.isclose(found["b"], 2 * found["c"]) and math.isclose(sum(found.values()), 1.5 * 2110)


def _plain_secrets(text):
    value = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    keys = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in k)
                    for k in ("password", "passwd", "secret", "token", "api_?key"))
    spans = [(m.start(), 0, m.end()) for m in re.finditer(f"({keys}){value}", text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(a, ("assign", "access", "hex")[k], b) for a, k, b in sorted(spans)]


def test_scanner_finds_what_single_expressions_find():
    rng = random.Random(2)
    # Made-up fragments of credentials.
    parts = ["password", "Secret", "token", "API_KEY", "apikey", "'", '"', " ", ":", "=", "abc",
             "abcdef123", "AKIA", "AKIA" + "Q" * 17, "0123456789abcdef" * 2, "é", "\n", "f" * 23, ","]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        found = [s for s in secrets.find(text) if s[1] in ("assign", "access", "hex")]
        assert found == _plain_secrets(text), text
    with pytest.raises(ValueError):
        secrets.Scanner((secrets.Rule("odd", "ab|abcd"),))


def test_redaction_keeps_the_rest(spark):
    # A made-up credential.
    frame = spark.createDataFrame([(1, "é token = 'abcdef12' end"), (2, None), (3, "")],
                                  "doc_id long, text string")
    out = {r[0]: r[1] for r in secrets.redact(frame).collect()}
    assert out == {1: "é [REDACTED]' end", 2: None, 3: ""}


def test_redaction_takes_whole_private_keys():
    # Made-up keys: random letters between the marks of a key file.
    rng = random.Random(8)
    lines = ["".join(rng.choices("ABCxyz019+/", k=n)) for n in (64, 64, 64, 9)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    for line_break in ("\n", "\r\n", "\\n", "\n    ", "\n> "):
        for body in (lines, fields + lines):
            whole = line_break.join([begin, *body, end])
            assert secrets._without(f"é {whole} on", secrets.RULES, "#") == "é # on"
            cut = line_break.join([begin, *body])
            assert secrets._without(f"é {cut}", secrets.RULES, "#") == "é #"
    assert secrets._without(f"{begin} starts a key.", secrets.RULES, "#") == "# starts a key."


def test_quality_measures(docs, no_docs, rows):
    out = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in rows:
        found, all_words = out[doc_id], words(text)
        runs = Counter(zip(all_words, all_words[1:], all_words[2:]))
        again = {j for i in range(len(all_words) - 2) if runs[tuple(all_words[i:i + 3])] > 1
                 for j in (i, i + 1, i + 2)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"], found["n_dup_lines"]) == (
            len(all_words), sum(map(len, all_words)), len(again), len(lines) - len(set(lines)))
        assert found["base_failed"] == (len(all_words) < 50 or 2 * len(again) > len(all_words))
    assert quality.judge(no_docs).count() == 0


def test_quality_drops_menus_and_keeps_prose(spark):
    rng = random.Random(1)
    prose = "\n".join(" ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(12)) + "."
                      for _ in range(8))
    menu = " | ".join("".join(rng.choices("aeioulmnrst", k=6)) for _ in range(80))
    frame = spark.createDataFrame([(1, prose), (2, menu), (3, prose + "\nAll rights reserved.")],
                                  "doc_id long, text string")
    kept = {r["doc_id"]: (r["kept"], r["clean_text"]) for r in quality.judge(frame).collect()}
    assert kept[1] == (True, prose) and not kept[2][0] and kept[3] == (True, prose)


def test_quality_judges_unspaced_scripts_by_characters(spark):
    rng = random.Random(2)
    ends = ["。", "！", "？", ""]  # made-up sentences; some lines break before their end

    def line(size):
        return "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(size))
    prose = "\n".join(line(18) + ends[i % 4] for i in range(60))
    menu = "\n".join(line(2) for _ in range(60))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(
        [(1, prose), (2, menu)], "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False}


def test_addressable_codes_give_any_token():
    values = np.random.default_rng(0).integers(0, 70_000, 5000)
    codes = token_store.AddressableCodes.of(values)
    again = token_store.AddressableCodes.from_parts(codes.parts())
    assert (again.decode() == values).all()
    assert all(again[i] == values[i] for i in range(0, 5000, 7))


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    path = run_folder(spark, "tokens")
    token_store.write_tokens(docs, path, vocabulary, end_id=2)
    out = token_store.checksums(token_store.read_documents(spark, path)).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(vocabulary), 0
    assert [r["doc_id"] for r in out] == sorted(r[0] for r in rows)
    for row, (_, text, *_) in zip(out, sorted(rows, key=lambda r: r[0])):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_full_word_store_keeps_what_is_used_most():
    encoded = []

    def encode(words):
        encoded.extend(words)
        return Ragged(np.array([ord(c) for w in words for c in w]), np.array([len(w) for w in words]))
    store, rng = WordStore(encode, remembered=20), random.Random(3)
    for _ in range(50):
        rows = [["the", "of"] + [str(rng.randrange(10**6)) for _ in range(rng.randrange(4))]
                for _ in range(5)] + [[]]
        at, counts = store.places(rows)
        found = store.rows.take(at).merged(counts)
        assert "".join(map(chr, found.flat)) == "".join(w for row in rows for w in row)
        assert found.lengths.tolist() == [len("".join(row)) for row in rows]
    assert encoded.count("the") == encoded.count("of") == 1


def test_odd_words_get_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    # Made-up words: capitals that lower-case unusually, marks, accents apart, control characters.
    texts = ["ΟΔΟΣ İstanbul ẞß", "ÉÉ?! Straße.,; don't DON'T it's,", "<|endoftext|> a", "a!\u0338 b",
             "ÿŸ µ×÷ ªº", "ab\u0301, Ab\u0301", "\x1c a\x1fb", "\x85a\u00a0b\u3000c\u200b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = run_folder(spark, "odd_tokens")
    token_store.write_tokens(docs, path, vocabulary, end_id=2)
    found = {r["doc_id"]: r["ids"] for r in token_store.read_documents(spark, path).collect()}
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        assert found[i] == tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_language_held_out(docs, no_docs, rows):
    model = language.fit(docs, train=F.col("doc_id") % 2 == 0)
    out = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    assert all(out[i]["lang_pred"] == rows[i][2] for i in range(60))
    assert [out[i]["lang_pred"] for i in (60, 61, 62, 63)] == ["und"] * 4
    nothing = language.fit(no_docs)
    assert {r["lang_pred"] for r in language.predict(docs, nothing).collect()} == {"und"}


def test_bpe_equals_the_library(docs, rows):
    import tiktoken
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"],
                                              "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    out = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).collect()}
    for doc_id, text, *_ in rows:
        assert out[doc_id]["ids"] == library.encode_ordinary(text or "")
        assert bytes(out[doc_id]["decoded"]) == (text or "").encode()
    codec, rng = byte_bpe.ByteBpe(tokens), random.Random(4)
    texts = ["".join(rng.choices("aabe  \n\t'sé漢1!", k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 3000, "ab" * 900, " " * 50 + "x"]
    found = codec.encode(texts)
    assert [found.flat[a:a + n].tolist() for a, n in zip(found.starts, found.lengths)] == [
        library.encode_ordinary(t) for t in texts]


def _plain_groups(rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        found = text.encode().lower().split() if text else []
        sets[doc_id] = {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [ngram_join.BLOCK_SHINGLES, 400])
@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 60)])
def test_near_copies_lose_no_link(spark, no_docs, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)  # 400: families of many blocks
    rng, rows = random.Random(size), []
    for i in range(160):  # made-up texts and edited copies of them
        found = (rng.choice(rows)[1].split() if rows and rng.random() < 0.6 else
                 [rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(rng.choice([1, 4, 12, 40, 200]))])
        for _ in range(rng.choice([0, 0, 1, 3])):
            found[rng.randrange(len(found))] = rng.choice("ijklm") * 3
        rows.append((i, " ".join(found)))
    rows += [(200, None), (201, ""), (202, rows[3][1])]
    out = ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    assert {r[0]: (r[1], r[2]) for r in out.collect()} == _plain_groups(rows, size, percent)
    assert ngram_join.near_copies(no_docs).count() == 0


def test_a_shared_passage_makes_no_family(spark, monkeypatch):
    rng, compared = random.Random(3), set()
    passage = " ".join(f"licence{i}" for i in range(100))
    texts = [f"{' '.join(f'word{rng.randrange(10**6)}' for _ in range(200))} {passage}" for _ in range(60)]
    # Made-up near copies: one of text 1, and more of text 2 than a rare word may have.
    copies = {60: 1} | {61 + i: 2 for i in range(2 * ngram_join.RARE_WORD)}
    rows = [*enumerate(texts), *((i, f"{texts[of]} end{i}") for i, of in copies.items())]
    in_blocks = ngram_join._in_blocks

    def seen(members, percent):
        compared.update(row.id for row in members.collect())
        return in_blocks(members, percent)
    monkeypatch.setattr(ngram_join, "_in_blocks", seen)
    out = ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in out.collect()} == {i: copies.get(i, i) for i, _ in rows}
    assert compared == {1, 2, *copies}


def test_monotone_sequences():
    rng = np.random.default_rng(3)
    for size, top in ((1, 1), (7, 3), (4000, 10**9), (3000, 4000)):
        values = np.sort(rng.integers(0, top, size))
        assert (EliasFano.of(values)[np.arange(size)] == values).all()
        distinct = np.unique(values)
        asked = rng.integers(0, top + 2, 500)
        place = np.minimum(np.searchsorted(distinct, asked), len(distinct) - 1)
        assert (EliasFano.of(distinct).find(asked) == np.where(distinct[place] == asked, place, -1)).all()


def test_language_model(spark, docs, no_docs, rows, monkeypatch):
    monkeypatch.setattr(trie_lm, "MOST_ENTRIES", 2000)  # some words are rare even here
    out = {r["doc_id"]: r for r in trie_lm.score(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {r[0]: [w.lower() for w in words(r[1])] + [None] for r in rows}
    counts = Counter(t for i, found in tokens.items() if i % 5 for t in found)
    total, kinds = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in found)
        assert math.isclose(out[i]["base_score"], base, rel_tol=1e-9)
        assert (out[i]["n_tokens"], out[i]["n_known"], out[i]["train_tokens"]) == (
            len(found), sum(counts[t] > 0 for t in found), total)
    # Texts whose words follow each other by a rule are likelier than their word counts tell.
    cycle = ["one", "two", "three", "four", "five", "six", "seven"]
    ruled = spark.createDataFrame([(i, " ".join((cycle * 5)[i % 7:i % 7 + 20])) for i in range(60)],
                                  "doc_id long, text string")
    for row in trie_lm.score(ruled, F.col("doc_id") >= 10).filter("doc_id < 10").collect():
        assert row["score"] > row["base_score"] / 4
    assert trie_lm.score(no_docs, F.lit(True)).count() == 0


@pytest.mark.parametrize("entries", [1, 300, 1 << 21])
def test_language_model_keeps_every_ngram(docs, rows, monkeypatch, entries):
    monkeypatch.setattr(trie_lm, "MOST_ENTRIES", entries)
    tokens = {r[0]: [w.lower() for w in words(r[1])] + [None] for r in rows}
    counts, after = Counter(), Counter()
    for i, found in tokens.items():
        if i % 5:
            counts.update(tuple(found[a:a + n]) for n in (1, 2, 3) for a in range(len(found) - n + 1))
    after.update(gram[:-1] for gram in counts)
    single = [n for gram, n in counts.items() if len(gram) == 1]
    total, kinds = sum(single), len(single)

    def likely(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (kinds + 1))
        lower, context = likely(gram[1:]), counts[gram[:-1]]
        if not context:
            return lower
        return (max(counts[gram] - 0.75, 0) + 0.75 * after[gram[:-1]] * lower) / context

    for row in trie_lm.score(docs, F.col("doc_id") % 5 != 0).collect():
        found = tokens[row["doc_id"]]
        score = sum(math.log10(likely(tuple(found[max(0, i - 2):i + 1]))) for i in range(len(found)))
        assert math.isclose(row["score"], score, abs_tol=0.001 * len(found))

