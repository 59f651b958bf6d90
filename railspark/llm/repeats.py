"""Passages that an earlier document has too: strings of 50 bytes by prefix doubling.

Ranks stand for ever longer strings: those of 2, 4, 8, 16 and 25 bytes from a position on are
put together from two ranks of shorter ones, at growing offsets, and a pair of ranks 25 bytes
apart stands for 50 bytes.  Ranks are 64-bit names of the bytes, so they need no numbering.
After each of three steps, Spark groups ranks, and only what is not yet decided goes on:

*Marks.*  Of the ranks within 50 bytes the smallest is their mark.  Equal strings have equal
marks, and neighbouring positions mostly share theirs.  Strings whose mark is in one text
only are unique.

*Runs.*  Neighbouring strings with one mark are a run.  A run that an earlier document has as
a whole is repeated, which settles copies and all but the ends of shared passages.

*Strings.*  What is left are marks with several different runs.  Only for those, and only in
the first document that has each run, are single strings compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.arrow import add_columns, map_rows
from railspark.llm.hash_filter import hash_filter, may_contain
from railspark.llm.words import mixed
from railspark.session import cut_lineage, stored

HALF = 25
LENGTH = 2 * HALF
# Positions handled at once, which bounds memory for very long texts.
BLOCK = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.dtype([("a", np.int64), ("b", np.int64)])
_OF_ONE = mixed(np.arange(1, 257, dtype=np.uint64))
# The name of each two bytes, by the number that they make.
_OF_TWO = mixed((_OF_ONE[:, None] * _FACTOR + _OF_ONE).ravel())


def ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the 25 bytes from each position on."""
    names = _OF_TWO[data[:-1].astype(np.uint16) << 8 | data[1:]]
    for step in (2, 4, 8, HALF - 16):
        names = mixed(names[:-step] * _FACTOR + names[step:])
    return names


def _blocks(text: bytes | None):
    """(start, ranks at each position) of parts that together have every string of 50 bytes."""
    data = np.frombuffer(text or b"", np.uint8)
    for start in range(0, len(data) - LENGTH + 1, BLOCK):
        yield start, ranks(data[start:start + BLOCK + LENGTH - 1])


def _smallest(names: np.ndarray) -> np.ndarray:
    """The mark of the 50 bytes from each position on."""
    for step in (1, 2, 4, 8, HALF + 1 - 16):
        names = np.minimum(names[:-step], names[step:])
    return names.view(np.int64)


def _runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of each run, and its mark and sum as a pair.

    The sum is over names of the run's strings, so runs with one sum have the same strings.
    """
    marks = _smallest(names)
    starts = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
    runs = np.empty(len(starts), _PAIR)
    runs["a"] = marks[starts]
    runs["b"] = mixed(np.add.reduceat(mixed(names[:-HALF] * _FACTOR + names[HALF:]), starts)).view(np.int64)
    return starts, runs


def _pairs(names: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The pairs of ranks that stand for the 50 bytes from the positions ``at`` on.

    The second is mixed again, so that halves that are equal or swapped differ in a ^ b too.
    """
    pairs = np.empty(len(at), _PAIR)
    pairs["a"], pairs["b"] = names[at].view(np.int64), mixed(names[at + HALF]).view(np.int64)
    return pairs


def _distinct(pairs: np.ndarray) -> np.ndarray:
    """One of each pair; as everywhere here, the exclusive or of its parts tells it apart."""
    hashes = pairs["a"] ^ pairs["b"]
    order = hashes.argsort()
    hashes = hashes[order]
    return pairs[order[np.concatenate([[True], hashes[1:] != hashes[:-1]])]] if len(pairs) else pairs


def _is_in(hashes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which hashes are among the sorted ``own``."""
    if not len(own):
        return np.zeros(len(hashes), bool)
    return own[np.minimum(own.searchsorted(hashes), len(own) - 1)] == hashes


def _strings_of(starts: np.ndarray, chosen: np.ndarray, count: int) -> np.ndarray:
    """The positions, of ``count``, that lie in chosen runs."""
    return np.flatnonzero(np.repeat(chosen, np.diff(np.append(starts, count))))


def _text_marks(text):
    found = [np.unique(_smallest(names)) for _, names in _blocks(text)]
    if found:
        yield (np.unique(np.concatenate(found)),)


def _shared_runs(known: np.ndarray):
    def of_row(doc_id, text):
        for _, names in _blocks(text):
            _, runs = _runs(names)
            if len(runs := _distinct(runs[may_contain(known, runs["a"])])):
                yield doc_id, runs["a"], runs["b"]
    return of_row


def _open_strings(known: np.ndarray):
    def of_row(doc_id, id_hash, text):
        for _, names in _blocks(text):
            starts, runs = _runs(names)
            chosen = may_contain(known, runs["a"] ^ runs["b"] ^ id_hash)
            if chosen.any():
                pairs = _distinct(_pairs(names, _strings_of(starts, chosen, len(names) - HALF)))
                yield doc_id, pairs["a"], pairs["b"]
    return of_row


def _cut(known_runs: np.ndarray, known_strings: np.ndarray):
    """A function that gives the rest of a text, its length before, and the removed spans.

    What was compared and isn't the document's own is an earlier one's.
    """
    def of_row(id_hash, text, own_runs, own_strings):
        data = np.frombuffer(text or b"", np.uint8)
        covered = np.zeros(len(data) + 1, np.int32)
        first_runs, first_strings = (np.sort(np.array(own or (), np.int64)) for own in (own_runs, own_strings))
        for start, names in _blocks(text):
            starts, runs = _runs(names)
            hashes = runs["a"] ^ runs["b"]
            repeated = may_contain(known_runs, runs["a"]) & ~_is_in(hashes, first_runs)
            at = _strings_of(starts, repeated, len(names) - HALF)
            opened = _strings_of(starts, ~repeated & may_contain(known_strings, hashes ^ id_hash), len(names) - HALF)
            pairs = _pairs(names, opened)
            at = np.concatenate([at, opened[~_is_in(pairs["a"] ^ pairs["b"], first_strings)]])
            covered[start + at] += 1
            covered[start + at + LENGTH] -= 1
        gone = covered.cumsum()[:-1] > 0
        if not gone.any():
            return text or b"", len(data), []
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).tolist()
        spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
        return data[~gone].tobytes(), len(data), spans
    return of_row


def _firsts(rows: DataFrame) -> DataFrame:
    """The first document of each pair, and a hash that tells its pairs apart."""
    return (rows.select("_of", F.explode(F.arrays_zip("a", "b")).alias("p"))
            .groupBy("p.a", "p.b").agg(F.min("_of").alias("_of"))
            .select("_of", "a", F.col("a").bitwiseXOR(F.col("b")).alias("hash")))


def _sent_filter(hashes: DataFrame):
    return hashes.sparkSession.sparkContext.broadcast(hash_filter(cut_lineage(hashes)))


def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``docs`` without the bytes that an earlier document has too.

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a
    smaller id; strings are judged on the whole texts as they came.  Adds ``kept`` (the
    other bytes in UTF-8, which may cut a character), ``n_bytes`` (before) and ``removed``
    (spans of bytes); they replace columns of these names, and all others stay.

    Null texts are empty, and texts of less than 50 bytes lose nothing.  Rows with one id
    are one document, and rows with a null id are one after all others.
    """
    text, doc_id = F.col(text_column).cast("binary"), F.col(id_column)
    id_hash = F.xxhash64(doc_id)
    pairs_schema = f"_of {docs.schema[id_column].dataType.simpleString()}, a array<long>, b array<long>"

    marks = map_rows(docs.select(text), lambda: _text_marks, "marks array<long>") \
        .select(F.explode("marks").alias("mark"))
    shared = _sent_filter(marks.groupBy("mark").count().filter("count > 1").select("mark"))
    runs = stored(_firsts(map_rows(
        docs.select(doc_id, text), lambda: _shared_runs(shared.value), pairs_schema)), "repeated_passages")

    undecided = runs.groupBy("a").count().filter("count > 1").select("a")
    opened = _sent_filter(runs.join(undecided, "a", "left_semi")
                          .select(F.col("hash").bitwiseXOR(F.xxhash64("_of")).alias("hash")).distinct())
    # Stored, so that the large shuffle behind it leaves the disk before the next one.
    strings = stored(_firsts(map_rows(
        docs.select(doc_id, id_hash, text), lambda: _open_strings(opened.value), pairs_schema))
        .select("_of", "hash"), "repeated_passages")

    none = F.lit(None).cast("long")
    own = cut_lineage(
        runs.select("_of", F.col("hash").alias("run"), none.alias("string"))
        .union(strings.select("_of", none, "hash"))
        .groupBy("_of").agg(F.collect_list("run").alias("_runs"), F.collect_list("string").alias("_strings")))
    joined = docs.join(own, doc_id.eqNullSafe(own["_of"]), "left").drop(own["_of"])
    return add_columns(joined, [id_hash, text, F.col("_runs"), F.col("_strings")],
                       lambda: _cut(shared.value, opened.value),
                       "kept binary, n_bytes long, removed array<struct<start:long,end:long>>") \
        .drop("_runs", "_strings")
