"""Secret scans with one combined deterministic automaton for all rules.

The rules' regular expressions become position automata, which the subset
construction combines into one automaton over bytes; minimisation then merges
equal states. A text is read once, byte by byte, and every rule's matches are
reported on the way: leftmost first, as long as possible, not overlapping
within a rule. The few reported ends are traced back to their starts.

Patterns may use literals, ``[classes]``, groups, ``|``, ``?``, ``*``, ``+``,
``{n}`` and ``{n,}``. A match may only grow by bytes that keep it a match
(checked when compiling), which holds for a prefix followed by a value.

Defined results: a null or empty text has no secrets; offsets count code
points, ends are exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """A kind of secret: pattern, and the least length of the value it must hold.

    ``fold`` makes letters match in either case. The value is the match
    without what ``lead`` matches at its start. What ``tail`` matches behind
    the pattern belongs to the secret too.
    """

    kind: str
    pattern: str
    least: int = 0
    fold: bool = False
    lead: str = ""
    tail: str = ""


# A key goes on to its END line. Where that is missing, header fields and base64 lines belong to it;
# lines may be indented, quoted, or joined by written-out line breaks.
_BREAK = r"""(?:[\s>"',+#*]|\\[nrt])*+"""
_KEY_BODY = (r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
             rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\r\n])*+)*+"
             rf"(?:(?:{_BREAK}[A-Za-z0-9/+=]{{16,}}+)++(?:{_BREAK}[A-Za-z0-9/+=]++)?)?")

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
         least=6, fold=True, lead=r"""[^:=]*[:=] *["']?"""),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{8,}", least=24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", tail=_KEY_BODY),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]+", least=40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("payment", "sk_live_[A-Za-z0-9]+", least=24),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+"),
)
REDACTED = "[REDACTED]"


class Positions:
    """Position automaton of one pattern: byte sets, first and last positions, followers."""

    def __init__(self, pattern: str, fold: bool = False):
        self.bytes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        self._text, self._at, self._fold = pattern, 0, fold
        empty, self.first, self.last = self._choice()
        if empty or self._at != len(pattern):
            raise ValueError(f"pattern matches nothing or cannot be read: {pattern!r}")
        self.before = [{p for p, after in enumerate(self.follow) if q in after}
                       for q in range(len(self.bytes))]

    def _peek(self) -> str:
        return self._text[self._at:self._at + 1]

    def _choice(self):
        empty, first, last = self._sequence()
        while self._peek() == "|":
            self._at += 1
            also, more, ends = self._sequence()
            empty, first, last = empty or also, first | more, last | ends
        return empty, first, last

    def _sequence(self):
        empty, first, last = True, frozenset(), frozenset()
        while self._peek() not in ("", "|", ")"):
            empty, first, last = self._join((empty, first, last), self._repeated())
        return empty, first, last

    def _join(self, a, b):
        for p in a[2]:
            self.follow[p] |= b[1]
        return (a[0] and b[0], a[1] | b[1] if a[0] else a[1], b[2] | a[2] if b[0] else b[2])

    def _repeated(self):
        began = self._at
        part = self._atom()
        mark, ended = self._peek(), self._at
        if mark == "{":
            self._at = self._text.index("}", ended) + 1
            least, comma, _ = self._text[ended + 1:self._at - 1].partition(",")
            resume = self._at
            for _ in range(int(least) - 1):
                self._at = began
                part = self._join(part, last := self._atom())
            self._at = resume
            if comma:
                tail = last if int(least) > 1 else part
                for p in tail[2]:
                    self.follow[p] |= tail[1]
        elif mark and mark in "?*+":
            self._at += 1
            if mark in "*+":
                for p in part[2]:
                    self.follow[p] |= part[1]
            part = (part[0] or mark in "?*", part[1], part[2])
        return part

    def _atom(self):
        char = self._peek()
        self._at += 1
        if char == "(":
            inner = self._choice()
            self._at += 1
            return inner
        if char == "[":
            end = self._text.index("]", self._at)
            body, allowed = self._text[self._at:end], set()
            self._at = end + 1
            for low, high in re.findall(r"(.)-(?=.)(.)|.", body) and re.findall(
                    r"(.)(?:-(.))?", body):
                allowed |= set(range(ord(low), ord(high or low) + 1))
        else:
            allowed = {ord(char)}
        if self._fold:
            allowed |= {ord(chr(b).swapcase()) for b in allowed}
        self.bytes.append(frozenset(allowed))
        self.follow.append(set())
        here = frozenset([len(self.bytes) - 1])
        return False, here, here

    def step(self, state: tuple, byte: int) -> tuple[tuple, bool]:
        """The search state after ``byte``, and whether a match ended just before it.

        A state is (matched, threads); a thread is the set of live positions
        of one start, older starts first.
        """
        matched, threads = state
        moved, taken = [], set()
        for live in threads:
            now = frozenset(q for p in live for q in self.follow[p]
                            if byte in self.bytes[q]) - taken
            taken |= now
            if now:
                moved.append(now)
        ended = matched and not moved
        if not matched or ended:
            fresh = frozenset(q for q in self.first if byte in self.bytes[q]) - taken
            moved += [fresh] if fresh else []
        accepting = [bool(live & self.last) for live in moved]
        if any(accepting):
            if not accepting[0]:
                raise ValueError("an earlier start could still match")
            return (True, (moved[0],)), ended
        if matched and not ended:
            raise ValueError("a match may only grow by bytes that keep it a match")
        return (False, tuple(moved)), ended

    def start_of(self, data: bytes, end: int, floor: int) -> int:
        """The leftmost start at or after ``floor`` of the match that ends at ``end``."""
        live, best = self.last, end
        for i in range(end - 1, floor - 1, -1):
            live = {p for p in live if data[i] in self.bytes[p]}
            if not live:
                break
            if live & self.first:
                best = i
            live = set().union(*(self.before[p] for p in live))
        return best


class Scanner:
    """All rules in one automaton: ``table[state + column]`` is the next state.

    ``columns`` maps a byte to its column: bytes that no rule tells apart share
    one. States are multiples of the number of columns; those from
    ``reporting`` on tell which rules' matches ended just before the byte read last.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.parts = [Positions(r.pattern, r.fold) for r in rules]
        self.leads = [re.compile(r.lead.encode()) for r in rules]
        self.tails = [re.compile(r.tail.encode()) for r in rules]
        sets = {s for p in self.parts for s in p.bytes}
        alike: dict[tuple, list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(byte in s for s in sets), []).append(byte)
        groups = list(alike.values())
        # A last column, of a byte that no rule has, stands for the end of a text.
        groups.append([256])
        self.columns = bytes(next(c for c, g in enumerate(groups) if b in g) for b in range(256))
        step = lru_cache(maxsize=None)(lambda rule, state, byte: self.parts[rule].step(state, byte))
        start = (tuple((False, ()) for _ in rules), ())
        numbers, rows, todo = {start: 0}, [], [start]
        while todo:
            nexts = []
            for state in todo:
                row = []
                for group in groups:
                    moved = [step(i, s, group[0]) for i, s in enumerate(state[0])]
                    then = (tuple(m[0] for m in moved), tuple(i for i, m in enumerate(moved) if m[1]))
                    if then not in numbers:
                        numbers[then] = len(numbers)
                        nexts.append(then)
                    row.append(numbers[then])
                rows.append(row)
            todo = nexts
        reports = [state[1] for state in numbers]
        self._minimise(np.array(rows), reports)

    def _minimise(self, table: np.ndarray, reports: list[tuple]) -> None:
        """Merge states that report and continue alike, and lay the table out flat."""
        kinds = {r: i for i, r in enumerate(sorted(set(reports)))}
        block = np.array([kinds[r] for r in reports])
        while True:
            _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == block.max():
                break
            block = finer
        # Silent states first, so one comparison finds a report.
        _, where = np.unique(block, return_index=True)
        order = sorted(range(len(where)), key=lambda b: (bool(reports[where[b]]), b))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.states, self.width = len(order), table.shape[1]
        self.start = int(place[block[0]]) * self.width
        self.reports = [reports[where[b]] for b in order]
        self.reporting = sum(not r for r in self.reports) * self.width
        moves = place[block[table[where[order]]]]
        numbers = [s * self.width for s in range(self.states)]
        self.table = [numbers[s] for s in moves.reshape(-1).tolist()]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of all secrets in UTF-8 bytes, in byte offsets, sorted."""
        table, reporting, state, ends = self.table, self.reporting, self.start, []
        for at, column in enumerate(data.translate(self.columns)):
            state = table[state + column]
            if state >= reporting:
                ends += [(rule, at) for rule in self.reports[state // self.width]]
        last = table[state + self.width - 1] // self.width
        ends += [(rule, len(data)) for rule in self.reports[last]]
        found, floor = [], [0] * len(self.rules)
        for rule, end in ends:
            start = self.parts[rule].start_of(data, end, floor[rule])
            floor[rule] = end
            lead = self.leads[rule].match(data, start, end)
            if end - lead.end() >= self.rules[rule].least:
                found.append((start, rule, self.tails[rule].match(data, end).end()))
        return sorted(found)


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The compiled scanner of a rule set, built once per process."""
    return Scanner(rules)


def find(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in ``text``, in code points, by start then rule order."""
    data = (text or "").encode()
    out, seen, chars = [], 0, 0
    spans = scanner(rules).spans(data)
    where = {}
    for at in sorted({x for start, _, end in spans for x in (start, end)}):
        chars += len(data[seen:at].decode())
        seen, where[at] = at, chars
    for start, rule, end in spans:
        out.append((where[start], rules[rule].kind, where[end]))
    return out


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                   T.StructField("kind", T.StringType()),
                                   T.StructField("end", T.IntegerType())]))


def secret_spans(docs: DataFrame, text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace the text column of ``docs`` by ``spans``: the secrets found in each whole text."""
    at_text = docs.columns.index(text_col)
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "spans")]
    places = [docs.columns.index(f.name) for f in kept]
    schema = T.StructType([*kept, T.StructField("spans", _SPANS)])

    def run(batches):
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"start": a, "kind": k, "end": b} for a, k, b in find(text.as_py(), rules)]
                     for text in batch.column(at_text)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in places), pa.array(found, kind)], names=schema.names)
    return docs.mapInArrow(run, schema)


def redact(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
           mark: str = REDACTED) -> DataFrame:
    """Replace every secret in the text column by ``mark``; overlapping secrets become one mark."""
    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda text: None if text is None else _without(text, rules, mark))
    return docs.withColumn(text_col, cleaned(F.col(text_col)))


def _without(text: str, rules: tuple[Rule, ...], mark: str) -> str:
    out, seen = [], 0
    for start, _, end in find(text, rules):
        if start >= seen:
            out += [text[seen:start], mark]
        seen = max(seen, end)
    return "".join([*out, text[seen:]]) if seen else text
