"""Benchmark passages in documents: winnowed fingerprints, joined and extended.

A window is ten consecutive words of a benchmark item (all words of a shorter item).
Of the runs of five words in each window, the one with the smallest hash is the window's
fingerprint.  Equal windows have equal fingerprints, so a document that holds a window
also holds its fingerprint, while sliding windows mostly share theirs and a text has far
fewer fingerprints than words.  Fingerprints of documents and items are joined, and each
hit is extended to the windows that the fingerprint stands for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.arrow import add_columns, map_rows
from railspark.llm.words import hashed, run_hashes
from railspark.session import cut_lineage

WINDOW_WORDS = 10
RUN_WORDS = 5
# Item fingerprints are sent to every task, to drop others before the join, only if
# there are at most this many (8 MB).
MOST_SENT = 1_000_000

# A-Z become a-z; of ASCII only digits and letters belong to words.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all other than ASCII characters."""
    return (text or b"").translate(_FOLDED).split()


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of every window of ``size`` words, in text order."""
    run = min(RUN_WORDS, size)
    runs = run_hashes(hashes, run)
    count = len(runs) - (size - run)
    least = runs[:max(count, 0)]
    for offset in range(1, size - run + 1):
        least = np.minimum(least, runs[offset:offset + count]) if count > 0 else least
    return least ^ np.uint64(size)


def _item_windows(item_id, text):
    """(size, window hash, fingerprint, item) of each window of an item."""
    found = hashed(words(text))
    if size := min(WINDOW_WORDS, len(found)):
        windows = run_hashes(found, size).view(np.int64).tolist()
        for window, mark in zip(windows, fingerprints(found, size).view(np.int64).tolist()):
            yield size, window, mark, item_id


def _hits(text, candidates):
    """The number of words, of words inside item windows, and the items."""
    found = words(text)
    if not candidates:
        return len(found), 0, []
    hashes = hashed(found)
    hit, items = np.zeros(len(found) + 1, np.int64), set()
    for size in {c["size"] for c in candidates}:
        own = {c["window"]: c["items"] for c in candidates if c["size"] == size}
        windows = run_hashes(hashes, size).view(np.int64)
        at = np.flatnonzero(np.isin(windows, np.fromiter(own, np.int64)))
        np.add.at(hit, at, 1)
        np.add.at(hit, at + size, -1)
        for window in np.unique(windows[at]).tolist():
            items.update(own[window])
    return len(found), int((hit.cumsum() > 0).sum()), sorted(items)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", item_id_column: str = "item_id",
                   item_text_column: str = "text") -> DataFrame:
    """``docs`` with what each shares with ``benchmark``.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of an item's window) and
    ``items`` (ids, as sorted strings, of the items with occurring windows); they
    replace columns of these names, and all other columns stay.

    Texts that are null or have no words have no windows and hit nothing.  Each row is
    judged by its own text, also if ids repeat or are null.  Items that repeat an id
    are one item; items without an id are left out.
    """
    windows = map_rows(
        benchmark.filter(F.col(item_id_column).isNotNull())
        .select(F.col(item_id_column).cast("string"), F.col(item_text_column).cast("binary")),
        lambda: _item_windows, "size int, window long, mark long, item string")
    windows = (windows.groupBy("size", "window", "mark")
               .agg(F.collect_set("item").alias("items")))
    windows = cut_lineage(windows)
    sizes = [row[0] for row in windows.select("size").distinct().collect()]
    marks = windows.select("mark").distinct().limit(MOST_SENT + 1)
    sent = None
    if marks.count() <= MOST_SENT:
        values = np.array(sorted(row[0] for row in marks.collect()), np.int64)
        sent = docs.sparkSession.sparkContext.broadcast(values)

    def marked():
        known = None if sent is None else sent.value

        def of_row(doc_id, text):
            hashes = hashed(words(text))
            for size in sizes:
                found = np.unique(fingerprints(hashes, size).view(np.int64))
                if known is not None:
                    found = found[np.isin(found, known)]
                if len(found):
                    yield doc_id, found
        return of_row

    id_type = docs.schema[id_column].dataType.simpleString()
    found = map_rows(docs.select(id_column, F.col(text_column).cast("binary")), marked,
                     f"_of {id_type}, marks array<long>")
    candidates = (found.select("_of", F.explode("marks").alias("mark"))
                  .join(windows, "mark").groupBy("_of")
                  .agg(F.collect_set(F.struct("size", "window", "items")).alias("_candidates")))
    joined = docs.join(candidates, docs[id_column].eqNullSafe(candidates["_of"]), "left").drop(candidates["_of"])
    return add_columns(joined, [F.col(text_column).cast("binary"), F.col("_candidates")],
                       lambda: _hits, "n_words long, n_hit long, items array<string>") \
        .drop("_candidates")
