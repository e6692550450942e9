"""Line-first quality rules, in Spark's built-in expressions only.

Every line of a text is judged on its own: lines of separators and symbols,
shouted lines, menu entries and known boilerplate are removed. A document is
rejected when the removed lines held too much of its words. Documents that are
too short, or mostly repeat their own word sequences, are rejected before.

Defined results: a null or empty text has no words and is rejected as too
short. Texts are judged whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\u000b\f\r"
MIN_WORDS = 50
# Rejected when more than this share of the words lies in repeated word sequences.
MAX_REPEATED = 0.5
# Rejected when the kept lines hold less than this share of the words.
MIN_KEPT = 0.5
SYMBOLS = "#*$%&|<>"
# Marks of menus, markup and emphasis; a prose line has few of them per word.
LINE_MARKS = SYMBOLS + "!~^=_{}[]\\/@»•·→"
# Phrases of lines that sites and licences add to texts.
BOILERPLATE = (
    "licensed under the", "all rights reserved", "terms of use", "privacy policy",
    "cookie policy", "accept cookies", "enable javascript", "click here", "sign up for our",
    "subscribe to our newsletter", "lorem ipsum", "powered by",
)
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\x{20000}-\x{3FFFF}]")
# Marks that end a sentence, with closing quotes and brackets.
SENTENCE_ENDS = ".!?:;…\"'”)。！？：；」』）．｡"
_SEQUENCE = 3


def _count_of(text: Column, marks: str) -> Column:
    """How many characters of ``text`` are among ``marks``."""
    return F.length(text) - F.length(F.translate(text, marks, ""))


def words_of(text: Column) -> Column:
    """The words of a text, in order: runs of anything but white space."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, r"[\x20\x09-\x0D]+"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once; Spark repeats shared parts of array functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def good_line(line: Column) -> Column:
    """Whether a line reads as text: punctuation, navigation, shouting and boilerplate rules."""
    def words(spaced: Column) -> Column:
        # Two characters count as a word where no spaces part them; only such lines have so long "words".
        return F.when(F.length(line) > 8 * spaced, F.greatest(
            spaced, (F.regexp_count(line, F.lit(UNSPACED)) / 2).cast("int"))).otherwise(spaced)

    def odd_for(words: Column) -> Column:
        marked = _count_of(line, LINE_MARKS) * 3 > words
        shouted = (words >= 5) & (F.upper(line) == line) & (F.lower(line) != line)
        menu = (words < 3) & ~line.rlike(rf"[{SENTENCE_ENDS}][\x20\x09-\x0D]*$")
        return marked | shouted | menu

    def boilerplate(lower: Column) -> Column:
        return reduce(or_, (F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE))

    spaced = _once(F.btrim(line, F.lit(WHITE)), lambda inner: _count_of(inner, WHITE) + 1)
    odd = _once(spaced, lambda n: _once(words(n), odd_for))
    return ~(odd | _once(F.lower(line), boilerplate))


def _repeated_windows(words: Column) -> Column:
    """(hash, place) of every 3-word window, sorted so that equal windows are neighbours."""
    size = F.greatest(F.size(words) - (_SEQUENCE - 1), F.lit(0))
    shifted = [F.slice(words, step + 1, F.size(words)) for step in range(_SEQUENCE)]
    runs = F.slice(F.arrays_zip(*shifted), F.lit(1), size)
    return F.sort_array(F.transform(runs, lambda run, place: F.struct(
        F.xxhash64(run).alias("window"), place.alias("place"))))


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures and verdicts of every whole text to ``docs``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in 3-word windows found
    twice or more), ``clean_text`` (the good lines), ``clean_words``,
    ``base_failed`` and ``kept``. Columns of those names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    staged = (docs.withColumn("_words", words_of(F.col(text_col)))
              .withColumn("_windows", _repeated_windows(F.col("_words")))
              .withColumn("_lines", F.filter(lines, lambda line: F.btrim(line, F.lit(WHITE)) != "")))
    windows = F.col("_windows")

    def found_again(item: Column, at: Column) -> Column:
        return (F.get(windows, at - 1)["window"].eqNullSafe(item["window"])
                | F.get(windows, at + 1)["window"].eqNullSafe(item["window"]))

    repeated = F.flatten(F.transform(F.filter(windows, found_again), lambda item: F.sequence(
        item["place"], item["place"] + (_SEQUENCE - 1))))
    measured = (staged.withColumn("n_words", F.size("_words").cast("long"))
                .withColumn("word_chars", F.length(F.translate(text, WHITE, "")).cast("long"))
                .withColumn("n_symbols", _count_of(text, SYMBOLS).cast("long"))
                .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines")))
                            .cast("long"))
                .withColumn("n_repeat_words", F.size(F.array_distinct(repeated)).cast("long"))
                .withColumn("clean_text", F.array_join(F.filter("_lines", good_line), "\n"))
                .withColumn("clean_words", F.regexp_count("clean_text", F.lit(r"[^\x20\x09-\x0D]+"))
                            .cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("clean_words") >= MIN_KEPT * F.col("n_words")))
            .drop("_words", "_windows", "_lines"))
