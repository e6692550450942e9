"""Similarity join of documents on the Jaccard index of their word n-grams.

Every document is a set of hashed shingles (runs of ``words`` words). A set's
shingles are dealt by hash into parts, and the hashes of each part are XORed
into one word of a parity sketch. A shingle that only one of two sets holds
changes one word, so the number of differing words never exceeds the size of
the sets' symmetric difference. Sets of similar size whose Jaccard index
reaches the threshold differ in at most D shingles; with more than D filled
parts at least one word must be equal (pigeonhole principle). Joining equal
words within a size band therefore finds every pair that can link.

1. One pass over the texts stores a row per document: set size, fingerprint
   and sketch words. Equal sets are joined on their fingerprint at once, so
   copies cost one row each and go no further.
2. Distinct sets that may link are gathered into families. Texts often share a
   sketch word by a common phrase, so one word alone proves little: two sets
   must share as many rare words as the pigeonhole leaves them. Common words
   count only between sets that have too few rare ones, as members of large
   groups of near copies do; those get one link to the smallest id under each
   word, never all their pairs.
3. Inside a family, one-bit-per-shingle parity sketches are compared first:
   pairs whose Hamming distance exceeds D cannot link. Only sets with a partner
   left are read again and verified; sets already connected are skipped.
   Families beyond ``BLOCK_SHINGLES`` are cut into blocks by set size. Each
   pair of blocks is one task, which gets only the sets whose size lets them
   link with one of the other block.

Defined results: a null or empty text, or one without words, has size 0 and
links with nothing; rows with a null id are sized but take no part in links;
repeated rows of one id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.llm.components import connected_components
from playmetrics.llm.storage import broadcast_if_small, stored
from playmetrics.llm.words import hash_words, mix, row_chunks, shingles, utf8

# Shingles held by one block of a family (8 bytes each, twice per task).
BLOCK_SHINGLES = 4_000_000
# Sets held by one block: every two of a task may have to be compared.
BLOCK_SETS = 8192
# Sets up to this size are sketched by their smallest shingles instead of by parts.
SMALL_SET = 64
# A sketch word held by more sets than this is common.
RARE_WORD = 8
# Words that linked sets share for certain, beyond what the pigeonhole needs.
_SPARE = 8
_PARITY_BITS = 2048
# The lowest bits of a sketch word name its band; one more tells marks from words.
_BAND, _MARK = 127, 128


class SizeBands:
    """Size bands, and the number of sketch parts that makes the pigeonhole hold in each.

    ``percent`` is the least Jaccard index of a link in percent. Bands grow by
    at least that ratio, so linked sets lie in the same or in adjacent bands.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        edges = [1, 2]
        while edges[-1] <= largest:
            edges.append(max(edges[-1] + 1, -(-edges[-1] * max(150, -(-10000 // percent)) // 100)))
        self.edges = np.array(edges)

    def most_differing(self, size: int, other: int) -> int:
        """Largest symmetric difference of two linked sets of these sizes."""
        return (100 - self.percent) * (size + other) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def of(self, size: int) -> list[int]:
        """The bands in which a set of this size meets its partners."""
        band = int(np.searchsorted(self.edges, size, side="right")) - 1
        return [band, band + 1] if self.largest_partner(size) >= self.edges[band + 1] else [band]

    def parts(self, band: int) -> tuple[int, int]:
        """The parts of a band's sketch and the most words in which linked sets differ there."""
        top = int(self.edges[band + 1]) - 1
        differing = self.most_differing(top, top)
        return differing + differing // 10 + 4 + _SPARE, differing


def sketch(found: np.ndarray, bands: SizeBands) -> np.ndarray:
    """The parity-sketch words of a sorted set of shingle hashes, each salted by band and part.

    Small sets give their smallest shingles: linked sets must share ``_SPARE``
    of them, or all they have in common if that is less. A set that leaves too many parts empty for the pigeonhole also gives
    a word that marks it (see :func:`near_copies`).
    """
    size, words = len(found), []
    for band in bands.of(size) if size else []:
        if bands.edges[band + 1] <= SMALL_SET:
            need = size - -(-size * bands.percent // 100) + _SPARE
            words.append(_in_band(mix(found[:need] + np.uint64(band)), band))
            continue
        parts, differing = bands.parts(band)
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        value = np.bitwise_xor.reduceat(mix(found), first)
        words.append(_in_band(mix(value + mix(part[first] + np.uint64(band << 32))), band))
        if len(first) <= min(differing, bands.largest_partner(size) - size):
            words.append(sparse_mark(band))
    return np.concatenate(words) if words else np.zeros(0, dtype=np.uint64)


def _in_band(words: np.ndarray, band: int) -> np.ndarray:
    return words & ~np.uint64(_BAND | _MARK) | np.uint64(band)


def sparse_mark(band: int) -> np.ndarray:
    """The word that marks sets of a band with too few filled parts."""
    return np.array([_MARK + band], dtype=np.uint64)


def _rows_of_sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle sets of a text column, in chunks: (first row, sets)."""
    data, offsets = utf8(column)
    for first, last in row_chunks(offsets):
        at = offsets[first:last + 1]
        yield first, shingles(*hash_words(data[at[0]:at[-1]], at - at[0]), words)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """Unsigned 64-bit arrays as an Arrow column of signed lists."""
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _sketches(docs: DataFrame, words: int, bands: SizeBands) -> DataFrame:
    """One row per document: id, set size, a 128-bit fingerprint of the set, both sketches."""
    def run(batches):
        for batch in batches:
            for first, sets in _rows_of_sets(batch.column(1), words):
                prints = np.array([(s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5A5A5A5A)).sum(
                    dtype=np.uint64)) for s in sets], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets],
                                                                       pa.int64()),
                     pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                     _lists([sketch(s, bands) for s in sets]),
                     pa.array([_parity(s).tobytes() for s in sets], pa.binary())],
                    names=["id", "size", "print1", "print2", "words", "parity"])
    return docs.mapInArrow(
        run, "id long, size long, print1 long, print2 long, words array<long>, parity binary")


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the given documents, other columns kept; ``text`` comes last."""
    kept = docs.columns[:-1]

    def run(batches):
        for batch in batches:
            for first, sets in _rows_of_sets(batch.column(len(kept)), words):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, len(sets)) for i in range(len(kept))),
                     _lists(sets)], names=[*kept, "found"])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema[:-1])
    return docs.mapInArrow(run, f"{schema}, found array<long>")


def _parity(found: np.ndarray) -> np.ndarray:
    """One bit per shingle, XORed: the Hamming distance is at most the symmetric difference."""
    at = (found & np.uint64(_PARITY_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=_PARITY_BITS).astype(np.uint8) & 1).view(np.uint64)


def linked(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray,
           bands: SizeBands) -> list[tuple[int, int]]:
    """Links that connect what the threshold connects, without testing connected pairs again.

    With two sides only pairs across them are tested. Sets come sorted by size.
    """
    sizes = np.array([len(s) for s in sets])
    bits = np.stack([_parity(s) for s in sets])
    label, out = np.arange(len(sets)), []
    across = side.min() != side.max()
    for i in range(len(sets)):
        end = int(np.searchsorted(sizes, bands.largest_partner(int(sizes[i])), side="right"))
        near = np.arange(i + 1, end)
        near = near[label[near] != label[i]]
        if across:
            near = near[side[near] != side[i]]
        if not len(near):
            continue
        apart = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
        most = (100 - bands.percent) * (sizes[near] + sizes[i]) // (100 + bands.percent)
        near, apart = near[apart <= most], apart[apart <= most]
        for j in near[np.argsort(apart, kind="stable")]:
            if label[i] == label[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= bands.percent * (sizes[i] + sizes[j] - common):
                out.append((int(ids[i]), int(ids[j])))
                label[label == label[j]] = label[i]
    return out


_TASK = ["family", "low", "high"]


def _possible_partners(members: DataFrame, bands: SizeBands) -> DataFrame:
    """The sets that may link with another one of a task, judged by size and parity sketch.

    ``members``: id, family, block, others, size, parity. ``others`` lists the
    blocks, its own among them, where a set may have partners. The task of two
    blocks is keyed by (smaller, larger).
    """
    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "id"])
        sizes, side = frame["size"].to_numpy(), frame["block"].to_numpy()
        bits = np.frombuffer(b"".join(frame["parity"]), dtype=np.uint64).reshape(len(frame), -1)
        partner = np.zeros(len(frame), dtype=bool)
        for i in range(len(frame)):
            end = int(np.searchsorted(sizes, bands.largest_partner(int(sizes[i])), side="right"))
            near = np.arange(i + 1, end)
            if key[1] != key[2]:
                near = near[side[near] != side[i]]
            if partner[i]:  # only sets without a partner have anything left to learn
                near = near[~partner[near]]
            apart = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = near[apart <= bands.most_differing(sizes[near], int(sizes[i]))]
            partner[near] = True
            partner[i] |= len(near) > 0
        return frame.loc[partner, ["id", *_TASK, "block"]]

    tasks = members.withColumn("other", F.explode("others")).select(
        "id", "family", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), "block", "size", "parity")
    # A set number of partitions: the rows are few bytes, but comparing them is the work.
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.repartition(parts, *_TASK).groupBy(*_TASK).applyInPandas(
        run, "id long, family long, low int, high int, block int")


def _links_in_families(members: DataFrame, bands: SizeBands) -> DataFrame:
    """Verified links between the sets of each task; ``members``: id, family, low, high, block, found."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(x, dtype=np.int64).view(np.uint64) for x in frame["found"]]
        order = np.lexsort((frame["id"], [len(s) for s in sets]))
        side = frame["block"].to_numpy()[order]
        pairs = linked(frame["id"].to_numpy()[order], [sets[i] for i in order], side, bands)
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return members.groupBy(*_TASK).applyInPandas(run, "a long, b long")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` Jaccard similarity.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set) and ``component_id`` (the smallest id reachable over links).
    """
    bands = SizeBands(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(_sketches(texts, words, bands), "sketches")

    same = ["size", "print1", "print2"]
    # Equal sets meet on their fingerprint: the smallest id stands for all copies.
    distinct = rows.filter("size > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("id"))
    copies = stored(rows.filter("size > 0 and id is not null").select("id", *same)
                    .join(distinct.withColumnRenamed("id", "first"), same)
                    .filter("id > first").select("id", "first"), "copies")
    singles = rows.filter("size > 0 and id is not null").select("id", "size", "words", "parity").join(
        broadcast_if_small(copies.select("id").distinct(), 16), "id", "left_anti")

    shared = _may_link(singles, bands)
    for band in _bands_with_sparse_sets(singles, bands):
        # Rare: some set fills too few parts, so every set of its band joins the family.
        low, high = int(bands.edges[band - 1]), int(bands.edges[band + 1])
        members = singles.filter(F.col("size").between(low, high - 1))
        shared = shared.union(members.select("id").join(members.agg(F.min("id").alias("least"))))
    families = connected_components(shared).toDF("id", "family")

    placed = _in_blocks(families.join(singles.select("id", "size").distinct(), "id"), percent)
    members = stored(_possible_partners(placed.join(
        singles.select("id", "parity").dropDuplicates(["id"]), "id"), bands), "members")
    found = _with_sets(texts.join(broadcast_if_small(members, 48), "id")
                       .select("id", *_TASK, "block", "text"), words)
    links = _links_in_families(found, bands)
    groups = connected_components(links.union(copies.select("id", "first"))).toDF("id", "component")

    return (rows.select("id", "size").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def _may_link(singles: DataFrame, bands: SizeBands) -> DataFrame:
    """Pairs of ids whose connected components hold every two sets that can link.

    ``singles``: id, size, words. Linked sets A and B differ in at most
    ``most_differing`` words of a band. So they share all but that many of A's
    rare words, or, if A and B have no more than that, perhaps common ones only.
    """
    band = F.col("word").bitwiseAND(_BAND).cast("int")
    held = stored(
        singles.select("id", F.explode("words").alias("word")).filter(F.col("word").bitwiseAND(_MARK) == 0)
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("word"))).filter("n > 1")
        .withColumn("band", band), "shared_words")
    rare = F.col("n") <= RARE_WORD

    # An id with several rows is judged by what its rows have in common at least.
    own = F.size(F.filter("words", lambda w: w.bitwiseAND(_BAND | _MARK) == F.col("band")))
    sets = held.groupBy("id", "band").agg(F.count_if(~rare).alias("common")).join(
        singles.select("id", "size", "words"), "id").withColumn("rare", own - F.col("common")).groupBy(
            "id", "band").agg(F.max("size").alias("size"), F.max("common").alias("common"),
                              F.min("rare").alias("rare"))
    # Bands of small sets, and those among them whose sets may have fewer than _SPARE shingles in common.
    small = F.col("band") < int(np.searchsorted(bands.edges, SMALL_SET, side="right")) - 1
    tiny = F.col("band") <= int(np.searchsorted(bands.edges, _SPARE * 100 / bands.percent))
    differing = F.array(*(F.lit(bands.parts(b)[1]) for b in range(len(bands.edges) - 1)))
    most = F.least(differing[F.col("band")], F.floor(F.col("size") * 100 / bands.percent) - F.col("size"))
    sets = stored(sets.withColumn("few", tiny | F.when(small, F.col("common") >= _SPARE).otherwise(
        F.col("rare") <= most)), "shared_sets")

    pairs = held.filter(rare).groupBy("word", "band").agg(F.collect_set("id").alias("ids")).select(
        "band", "ids", F.explode("ids").alias("a")).select("band", "a", F.explode("ids").alias("b")).filter(
            "a < b").groupBy("band", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select("band", F.col("id").alias(side), *(
            F.col(c).alias(f"{c}_{side}") for c in ("size", "common", "rare"))), ["band", side])
    apart = F.floor((100 - bands.percent) * (F.col("size_a") + F.col("size_b")) / (100 + bands.percent))
    pairs = pairs.filter(tiny | (F.col("n") >= F.when(small, _SPARE - F.least("common_a", "common_b"))
                                 .otherwise(F.greatest("rare_a", "rare_b") - apart)))

    under_word = Window.partitionBy("word").orderBy("id")
    common = held.filter(~rare).join(sets.filter("few").select("id", "band"), ["id", "band"]).select(
        "id", F.first("id").over(under_word).alias("least")).filter("id > least")
    return pairs.select("a", "b").union(common)


def _in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Cut families into blocks by set size and find the blocks where each set may have partners.

    ``members``: id, family, size. Only the number of sets of each size is
    summed up in order; sets of one size are spread by a hash of their id.
    """
    by_size = Window.partitionBy("family").orderBy("size")
    room = F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    sizes = members.groupBy("family", "size").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum(room * F.col("n")).over(by_size) - room * F.col("n"))
    at = F.col("before") + room * F.pmod(F.xxhash64("id"), F.col("n"))
    placed = stored(members.join(sizes, ["family", "size"]).select(
        "id", "family", "size", F.floor(at / BLOCK_SHINGLES).cast("int").alias("block")), "blocks")
    blocks = placed.groupBy("family", "block").agg(
        F.min("size").alias("low"), F.max("size").alias("high")).groupBy("family").agg(
            F.collect_list(F.struct("block", "low", "high")).alias("blocks"))

    def may_link(other):
        # Linked sets differ in size at most as far as the threshold allows.
        smaller, larger = F.least("size", other["high"]), F.greatest("size", other["low"])
        return (other["block"] == F.col("block")) | (larger * percent <= smaller * 100)
    return placed.join(broadcast_if_small(blocks, 64), "family").select(
        "id", "family", "block", "size", F.transform(F.filter("blocks", may_link), lambda b: b["block"])
        .alias("others"))


def _bands_with_sparse_sets(singles: DataFrame, bands: SizeBands) -> list[int]:
    """Bands in which a set carries the mark of too few filled parts (one entry per band)."""
    marks = {int(sparse_mark(b).view(np.int64)[0]): b for b in range(1, len(bands.edges) - 1)}
    held = singles.select(F.explode(F.array_intersect(
        "words", F.array(*[F.lit(m) for m in marks]))).alias("mark")).distinct().collect()
    return [marks[row["mark"]] for row in held]
