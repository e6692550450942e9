"""Personal data in texts: strict rules, and a semi-Markov random field for what they miss.

Rules find e-mail and IP addresses, payment cards and phone numbers in their
standard forms. The random field then looks at the rest: it scores whole
candidate spans (their digits, separators, check digits and edges) and a
dynamic program over their boundaries chooses the best set of spans and kinds
that do not overlap. It learns from what the rules find in a bounded sample of
documents, also written in other common ways (a phone number without its
country code, a card in groups of four), and from near misses made from it.

Defined results: a null or empty text holds nothing; offsets count code
points, ends are exclusive; spans are ordered by start, then by kind as in
``KINDS``. When the sample teaches nothing, the rules' spans are all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.llm.storage import stored
from playmetrics.llm.words import row_chunks, utf8

KINDS = ("email", "ip", "card", "phone")
# The random field learns from about this many documents and at most so many places in them.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_PLACES = 1_000
# Longest span that the random field considers, in tokens: runs of letters or digits, and marks.
MOST_TOKENS = 24
_CONTEXT = 30
_PASSES = 6

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything in a standard form; each kind by itself."""
    found, floor = [], 0
    at = text.find("@")
    while at >= 0:
        # The address starts where the characters before the @ stop being those of a name.
        start = floor + len(text[floor:at].rstrip(_LOCAL_PART))
        floor = at + 1
        domain = _DOMAIN.match(text, floor)
        if start < at and domain:
            floor = domain.end()
            found.append((start, 0, floor))
        at = text.find("@", floor)
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


_LETTER, _DIGIT, _SPACE = 1, 2, 3
_CLASS = np.zeros(256, dtype=np.int8)
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_DOUBLED = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
# Characters that may stand right before or behind data without belonging to it.
_PLAIN_BEFORE = _CLASS > 0
_PLAIN_BEFORE[[*b"([{<\"':;,="]] = True
_PLAIN_BEHIND = _CLASS == _SPACE
_PLAIN_BEHIND[[*b".,;:!?)]}>\"'"]] = True
# Marks that data may hold; all others end a stretch of candidates.
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[*b".-@()+_%"]] = True
# Bytes of text, and candidates, that are looked at together; they bound the temporary arrays.
_BYTES_AT_ONCE = 1 << 19
_SPANS_AT_ONCE = 1 << 17


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)]).astype(np.int32)


class Candidates:
    """Spans that may be personal data: whole tokens in and between words with a digit or @.

    ``begin`` and ``end`` are their byte places, in the order of the ends.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, taken: np.ndarray | None = None):
        """``taken`` marks bytes that no span may hold."""
        kind = _CLASS[data]
        digit, letter, space = kind == _DIGIT, kind == _LETTER, kind == _SPACE
        row_edge = np.zeros(len(data) + 1, dtype=bool)
        row_edge[offsets] = True
        row_edge[[0, -1]] = True
        changed = np.append(True, kind[1:] != kind[:-1]) | row_edge[:-1]
        word = np.cumsum(changed & (space | np.append(True, space[:-1]) | row_edge[:-1])) - 1
        useful = np.bincount(word, digit | (data == ord("@"))) > 0
        # A single space between two useful words belongs to their stretch.
        alone = np.bincount(word) == 1
        is_space = np.bincount(word, space) > 0
        useful[1:-1] |= is_space[1:-1] & alone[1:-1] & useful[:-2] & useful[2:]
        inside = useful[word] & ((kind > 0) | _MARKS[data])
        starts = np.flatnonzero(inside & (changed | (kind == 0)))
        stretch_edge = row_edge[:-1] | np.append(True, ~inside[:-1])
        stretch = np.cumsum(stretch_edge & inside)[starts]
        ends = np.append(starts[1:], len(data))
        last_of_stretch = np.append(stretch[1:] != stretch[:-1], True)[:len(starts)]
        outside = np.append(np.flatnonzero(~inside | row_edge[:-1]), len(data))
        after = outside[np.searchsorted(outside, starts, side="right")]
        ends = np.where(last_of_stretch, after, ends)

        digits, ats = _sums(digit), _sums(data == ord("@"))
        used = _sums(taken) if taken is not None else np.zeros(len(data) + 1, dtype=np.int64)
        before = np.append(0, kind[:-1])
        before[offsets[:-1][offsets[:-1] < len(data)]] = 0
        behind = np.append(kind, 0)[1:]
        behind = np.where(row_edge[1:], 0, behind)
        wordy = (kind == _LETTER) | digit
        may_begin = ((wordy & ~((before == _LETTER) | (before == _DIGIT)))
                     | (data == ord("+")) | (data == ord("(")))
        may_end = wordy & ~((behind == _LETTER) | (behind == _DIGIT))
        begins = np.flatnonzero(may_begin[starts])
        found = []
        for size in range(1, MOST_TOKENS + 1):
            begins = begins[begins + size <= len(starts)]
            begins = begins[stretch[begins + size - 1] == stretch[begins]]
            a, b = starts[begins], ends[begins + size - 1]
            good = may_end[b - 1] & (used[b] == used[a]) & (
                (digits[b] - digits[a] >= 7) | (ats[b] - ats[a] == 1)
                | (digits[b] - digits[a] >= 4) & (data[a] != ord("(")) & (size == 7))
            found.append((a[good], b[good]))
        self.begin = np.concatenate([a for a, _ in found])
        self.end = np.concatenate([b for _, b in found])
        order = np.lexsort((self.begin, self.end))
        self.begin, self.end = self.begin[order], self.end[order]
        self._measure(data, offsets, digit, letter, changed)

    def _measure(self, data, offsets, digit, letter, changed) -> None:
        """Running counts from which the features of any span follow."""
        self.sums = {mark: _sums(data == ord(mark)) for mark in ".- @()+"}
        self.sums |= {"digit": _sums(digit), "letter": _sums(letter), "group": _sums(digit & changed)}
        starts = np.flatnonzero(digit & changed)
        ends = np.flatnonzero(digit & np.append(~digit[1:] | changed[1:], True)) + 1
        sizes = ends - starts
        value = sum(np.where(sizes > i, (data[np.maximum(ends - 1 - i, 0)].astype(int) - 48) * 10 ** i, 0)
                    for i in range(3))
        # Counted by groups of digits: too large for an address, not of four digits, long.
        self.group_sums = [_sums((sizes > 3) | (value > 255)), _sums(sizes != 4), _sums(sizes > 6)]
        digits = data[digit].astype(int) - 48
        even = np.arange(len(digits)) % 2 == 0
        self.checks = np.stack([_sums(np.where(even, _DOUBLED[digits], digits)),
                                _sums(np.where(even, digits, _DOUBLED[digits]))])
        self.last_at = np.maximum.accumulate(np.where(data == ord("@"), np.arange(len(data)), 0))
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        self.free_start = edge[:-1] | _PLAIN_BEFORE[np.append(32, data[:-1])]
        self.free_end = edge | _PLAIN_BEHIND[np.append(data, 32)]

    def features(self, part: slice = slice(None)) -> np.ndarray:
        """What the random field sees of each span: one row of 0 and 1 for each."""
        a, b = self.begin[part], self.end[part]

        def count(name):
            return self.sums[name][b] - self.sums[name][a]

        n, groups, letters, dots, dashes, spaces, ats, plus, opened, closed = map(
            count, ("digit", "group", "letter", ".", "-", " ", "@", "+", "(", ")"))
        others = (b - a) - n - letters - dots - dashes - spaces - ats - plus - opened - closed
        numeric = (letters == 0) & (ats == 0) & (others == 0)
        first, last = self.sums["group"][a], self.sums["group"][b]
        large, uneven, long = (sums[last] - sums[first] for sums in self.group_sums)
        ranks = self.sums["digit"]
        side = ranks[b] % 2
        checked = (self.checks[side, ranks[b]] - self.checks[side, ranks[a]]) % 10 == 0
        dotted = (ats == 1) & (self.sums["."][b] > self.sums["."][self.last_at[b - 1]])
        leading_plus = self.sums["+"][a + 1] > self.sums["+"][a]
        card = numeric & (n >= 12) & (n <= 19)
        return np.stack([
            np.ones(len(a), dtype=bool), letters > 0, others > 0, ats == 1, dotted & (spaces == 0),
            ats > 1, numeric & (plus == 1) & leading_plus, plus > 1,
            numeric & (opened == 1) & (closed == 1), opened != closed,
            numeric & (dots == 3) & (groups == 4) & (dashes + spaces == 0) & (large == 0),
            dots > 0, dashes > 0, spaces > 0, *(numeric & (groups == i) for i in (1, 2, 3, 4)),
            groups > 4, numeric & (uneven == 0), long > 0, numeric & (n < 9),
            numeric & (n >= 9) & (n <= 11), numeric & (n >= 12) & (n <= 15),
            numeric & (n >= 16) & (n <= 19), n > 19, card & checked, card & ~checked,
            self.free_start[a], self.free_end[b]], axis=1).astype(np.float32)


def _stretches(begin: np.ndarray, end: np.ndarray) -> Iterator[slice]:
    """Groups of spans, ordered by their ends, that overlap directly or through others."""
    if len(end):
        # Read from the back, a group ends where no later span begins before this one's end.
        least = np.minimum.accumulate(begin[::-1])[::-1]
        cuts = [0, *(np.flatnonzero(least[1:] >= end[:-1]) + 1).tolist(), len(end)]
        yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]))


def best_spans(begin: list[int], end: list[int], score: list[float]) -> list[int]:
    """The spans of greatest total score that do not overlap; text outside spans scores 0."""
    places = sorted({*begin, *end})
    rank = {place: i for i, place in enumerate(places)}
    by_end: list[list[int]] = [[] for _ in places]
    for i, place in enumerate(end):
        by_end[rank[place]].append(i)
    best, last = [0.0] * len(places), [-1] * len(places)
    for i in range(1, len(places)):
        best[i] = best[i - 1]
        for span in by_end[i]:
            value = best[rank[begin[span]]] + score[span]
            if value > best[i]:
                best[i], last[i] = value, span
    chosen, i = [], len(places) - 1
    while i > 0:
        if last[i] < 0:
            i -= 1
        else:
            chosen.append(last[i])
            i = rank[begin[last[i]]]
    return chosen[::-1]


def _log_add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def span_chances(begin: list[int], end: list[int], score: list[float]) -> np.ndarray:
    """The probability of each span, summed over all sets of spans that do not overlap."""
    places = sorted({*begin, *end})
    rank = {place: i for i, place in enumerate(places)}
    a, b = [rank[p] for p in begin], [rank[p] for p in end]
    ahead, back = [0.0] * len(places), [0.0] * len(places)
    by_end = sorted(range(len(a)), key=b.__getitem__)
    by_begin = sorted(range(len(a)), key=a.__getitem__)
    for i in range(1, len(places)):
        ahead[i] = ahead[i - 1]
        while by_end and b[by_end[0]] == i:
            span = by_end.pop(0)
            ahead[i] = _log_add(ahead[i], ahead[a[span]] + score[span])
    for i in range(len(places) - 2, -1, -1):
        back[i] = back[i + 1]
        while by_begin and a[by_begin[-1]] == i:
            span = by_begin.pop()
            back[i] = _log_add(back[i], back[b[span]] + score[span])
    return np.array([math.exp(min(0.0, ahead[x] + s + back[y] - ahead[-1]))
                     for x, y, s in zip(a, b, score)])


def _other_forms(before: str, span: str, kind: int, after: str) -> Iterator[tuple[str, str, int, str]]:
    """The example itself, other ways to write it, and near misses (kind -1)."""
    yield before, span, kind, after
    digits = _digits(span)
    if kind > 0:  # other numbers may stand beside it
        yield before, span, kind, f" {digits[:4]}{after}"
        yield f"{before} {digits[:2]} ", span, kind, after
    if kind == 1:
        yield before, re.sub(r"^[0-9]+", "256", span), -1, after
    if kind == 2:
        fours = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        for mark in (".", " ", "-"):
            yield before, mark.join(fours), kind, after
        wrong = digits[:-1] + str((int(digits[-1]) + 3) % 10)
        yield before, wrong, -1, after
        yield before, " ".join(wrong[i:i + 4] for i in range(0, len(wrong), 4)), -1, after
    if kind == 3 and len(digits) >= 10:
        area, middle, rest = digits[-10:-7], digits[-7:-4], digits[-4:]
        for form in (f"({area}) {middle}-{rest}", f"{area}-{middle}-{rest}", f"{area}.{middle}.{rest}"):
            yield before, form, kind, after
        yield before, digits[-10:], -1, after
        yield before, f"{digits}-{digits}", -1, after
        yield before, "-".join(digits[-9:]), -1, after


def learn(places: list[tuple[str, str, int, str]]) -> np.ndarray | None:
    """Weights (feature x kind) from places in texts: text before, span, kind or -1, text after."""
    examples = []
    for place in places:
        for before, span, kind, after in (_other_forms(*place) if place[2] >= 0 else [place]):
            data, offsets = utf8(pa.array([before + span + after]))
            spans = Candidates(data, offsets)
            if not len(spans.begin):
                continue
            gold = np.zeros((len(spans.begin), len(KINDS)))
            if kind >= 0:
                start = len(before.encode())
                right = (spans.begin == start) & (spans.end == start + len(span.encode()))
                if not right.any():
                    continue
                gold[right, kind] = 1
                # Other data nearby has no label here: leave out what does not touch the span.
                near = (spans.begin < start + len(span.encode())) & (spans.end > start)
            else:
                near = np.ones(len(gold), dtype=bool)
            examples.append((spans.begin[near].tolist(), spans.end[near].tolist(),
                             spans.features()[near], gold[near]))
    if not any(gold.any() for *_, gold in examples):
        return None
    weights = np.zeros((examples[0][2].shape[1], len(KINDS)))
    weights[0] = -2.0
    squares = np.full(weights.shape, 1e-2)
    order = np.random.Generator(np.random.PCG64(1))
    for _ in range(_PASSES):
        for i in order.permutation(len(examples)):
            begin, end, features, gold = examples[i]
            scores = features @ weights
            high = scores.max(axis=1, keepdims=True)
            parts = np.exp(scores - high)
            total = parts.sum(axis=1, keepdims=True)
            chance = span_chances(begin, end, (high + np.log(total))[:, 0].tolist())
            step = features.T @ (gold - chance[:, None] * parts / total) - 1e-4 * weights
            squares += step * step
            weights += 0.3 * step / np.sqrt(squares)
    return weights


def _places(text: str) -> Iterator[tuple[str, str, int, str]]:
    """What the rules find in a text with its surroundings, and other spans with digits."""
    seen = 0
    for start, kind, end in rule_spans(text):
        if start >= seen:
            yield text[max(start - _CONTEXT, seen):start], text[start:end], kind, text[end:end + _CONTEXT]
            seen = end
    for m in re.finditer(r"[0-9][0-9 .-]{6,}", text):
        around = text[max(m.start() - _CONTEXT, 0):m.end() + _CONTEXT]
        if len(around) < 200 and not rule_spans(around):
            yield "", around, -1, ""


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        documents: int = SAMPLE_DOCUMENTS, places: int = SAMPLE_PLACES) -> np.ndarray | None:
    """Learn the random field from about ``documents`` texts, chosen by a hash of their ids.

    At most ``places`` places of each kind reach the driver. None when there is nothing to learn.
    """
    share = min(1.0, documents / max(1, docs.count()))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003

    def collect(batches):
        for batch in batches:
            found = [p for text in batch.column(0).to_pylist() if text for p in _places(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in found], kind) for i, kind in enumerate(
                    (pa.string(), pa.string(), pa.int32(), pa.string()))],
                names=["before", "span", "kind", "after"])

    found = docs.filter(draw <= share).select(text_col).mapInArrow(
        collect, "before string, span string, kind int, after string").distinct()
    found = stored(found, "places")
    order = F.xxhash64("span", "before"), "span", "before", "after"
    chosen = []
    for kind in range(-1, len(KINDS)):
        chosen += [tuple(row) for row in found.filter(F.col("kind") == kind).orderBy(*order).limit(
            places // (len(KINDS) + 1)).collect()]
    return learn(chosen)


_SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("kind", T.StringType()),
    T.StructField("end", T.IntegerType()), T.StructField("by_rule", T.BooleanType())]))


def learned_spans(data: np.ndarray, offsets: np.ndarray, taken: np.ndarray,
                  weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(begin, kind number, end) in bytes of what the random field finds outside ``taken``."""
    spans = Candidates(data, offsets, taken)
    found = []
    for first in range(0, len(spans.begin), _SPANS_AT_ONCE):
        part = slice(first, first + _SPANS_AT_ONCE)
        scores = spans.features(part) @ weights
        # Leaving a span out scores 0, so no best set holds one that scores less.
        good = np.flatnonzero(scores.max(axis=1) > 0)
        found.append((spans.begin[part][good], spans.end[part][good], scores[good]))
    if found:
        begin, end, scores = map(np.concatenate, zip(*found))
        kinds, best = scores.argmax(axis=1), scores.max(axis=1)
        for group in _stretches(begin, end):
            for i in best_spans(begin[group].tolist(), end[group].tolist(), best[group].tolist()):
                at = group.start + i
                yield int(begin[at]), int(kinds[at]), int(end[at])


def find(docs: DataFrame, weights: np.ndarray | None, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``spans``: the personal data in each whole text.

    ``by_rule`` tells the standard forms from what the random field adds.
    """
    at_text = docs.columns.index(text_col)
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "spans")]
    places = [docs.columns.index(f.name) for f in kept]
    schema = T.StructType([*kept, T.StructField("spans", _SPANS)])
    item = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()),
                      ("by_rule", pa.bool_())])

    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(at_text))
            found = []
            for first, last in row_chunks(offsets, _BYTES_AT_ONCE):
                at = offsets[first:last + 1]
                found += _found(data[at[0]:at[-1]], at - at[0], weights)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in places), pa.array(found, pa.list_(item))],
                names=schema.names)
    return docs.mapInArrow(run, schema)


def _found(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None) -> list[list[dict]]:
    """The spans of each text, in code points."""
    chars = _sums((data & 0xC0) != 0x80)
    first_char = chars[offsets]
    marked = _sums((_CLASS[data] == _DIGIT) | (data == ord("@")))
    out: list[list[tuple[int, int, int, bool]]] = [[] for _ in offsets[1:]]
    taken = np.zeros(len(data), dtype=bool)
    for row in np.flatnonzero(np.diff(marked[offsets])).tolist():
        text = data[offsets[row]:offsets[row + 1]].tobytes().decode()
        out[row] = [(*span, True) for span in rule_spans(text)]
        for start, _, end, _ in out[row]:
            a, b = np.searchsorted(chars, [first_char[row] + start, first_char[row] + end], "right") - 1
            taken[a:b] = True
    if weights is not None and len(data):
        for begin, kind, end in learned_spans(data, offsets, taken, weights):
            row = int(np.searchsorted(offsets, begin, side="right")) - 1
            out[row].append((int(chars[begin] - first_char[row]), kind,
                             int(chars[end] - first_char[row]), False))
    return [[{"start": a, "kind": KINDS[k], "end": b, "by_rule": rule} for a, k, b, rule in sorted(row)]
            for row in out]
