"""Lines that repeat across documents: two Bloom filters, then exact confirmation.

The first filter holds the lines seen once, the second those seen in a second document.
Each task fills a pair of its own; merging two pairs also moves what both saw once to
the second filter.  Only lines that the second filter knows can be repeats.  They alone
are shuffled, as 128-bit digests, to find which really occur in several documents and
which document is the first.

The filters have a fixed size, so the merged one can be sent to every task.  In a corpus
that fills them, more lines are suspected and shuffled; the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from railspark.llm.arrow import add_columns, map_rows
from railspark.session import cut_lineage

# 2 ** 26 bits, or 8 MB, for each filter; blocks of them are merged one by one.
FILTER_BITS = 26
BLOCK_BITS = 19
LEAST_CHARACTERS = 10


def line_key(line: bytes) -> bytes | None:
    """What makes two lines equal: the line without white space at its ends, A-Z in
    lower case; None if it is too short to count."""
    key = line.strip().lower()
    if len(key) < LEAST_CHARACTERS or (len(key) < 4 * LEAST_CHARACTERS
                                       and len(key.decode(errors="replace")) < LEAST_CHARACTERS):
        return None
    return key


def _digests(text: bytes | None) -> list[bytes]:
    """Digests of the distinct lines that count."""
    keys = {line_key(line) for line in (text or b"").split(b"\n")}
    return [xxh3_128_digest(key) for key in keys if key is not None]


def _bits(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each digest in a filter: their bytes' places, and the bits in these."""
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    places = (halves >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return places >> 3, (128 >> (places & 7)).astype(np.uint8)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pair of filters of one task, in compressed blocks."""
    once, twice = np.zeros((2, 1 << FILTER_BITS - 3), np.uint8)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            if digests := _digests(text):
                places, bits = _bits(digests)
                seen = (once[places] & bits).all(axis=1)
                np.bitwise_or.at(twice, places[seen], bits[seen])
                np.bitwise_or.at(once, places, bits)
    rows = []
    blocks = [x.reshape(-1, 1 << BLOCK_BITS - 3) for x in (once, twice)]
    for block in np.flatnonzero(blocks[0].any(axis=1)).tolist():
        rows.append((block, *(zlib.compress(x[block].tobytes(), 1) for x in blocks)))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                         names=["block", "once", "twice"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter's blocks, from the pairs of all tasks sorted by block."""
    current, once, twice = None, 0, 0

    def merged() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([twice.tobytes()])],
                                          names=["block", "twice"])

    for batch in batches:
        for block, *pair in zip(*(c.to_pylist() for c in batch.columns)):
            new_once, new_twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in pair)
            if block != current:
                if current is not None:
                    yield merged()
                current, once, twice = block, new_once, new_twice
            else:
                twice = twice | new_twice | (once & new_once)
                once = once | new_once
    if current is not None:
        yield merged()


def repeated_lines_filter(texts: DataFrame) -> bytes:
    """The merged second filter over the only column of ``texts``, as packed bits."""
    blocks = (texts.mapInArrow(_fill, "block long, once binary, twice binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(_merge, "block long, twice binary"))
    filled = np.zeros((1 << FILTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in blocks.toLocalIterator():
        filled[row.block] = np.frombuffer(row.twice, np.uint8)
    return filled.tobytes()


def _cleaned(text, dropped):
    """The kept lines, the number of lines and how many were dropped."""
    lines = (text or b"").split(b"\n")
    if not dropped:
        return (text or b"").decode(errors="replace"), len(lines), 0
    gone = set(dropped)
    kept = [line for line in lines
            if (key := line_key(line)) is None or xxh3_128_digest(key) not in gone]
    return b"\n".join(kept).decode(errors="replace"), len(lines), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` without lines that a document with a smaller id has too.

    Lines are equal if they differ only in white space at their ends and in the case
    of A-Z; lines of fewer than ten characters always stay.  The text column holds the
    kept lines; ``n_lines`` (lines before) and ``n_dropped`` are added and replace
    columns of these names.  All other columns stay.

    A null or empty text is one empty line and comes back empty.  Rows with the same
    id are one document: they keep or lose a line together.  Rows with a null id are
    one document, after all others.
    """
    texts = docs.select(F.col(text_column).cast("binary"))
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(repeated_lines_filter(texts))

    def suspects():
        known = np.frombuffer(twice.value, np.uint8)

        def of_row(doc_id, text):
            if digests := _digests(text):
                places, bits = _bits(digests)
                for i in np.flatnonzero((known[places] & bits).all(axis=1)).tolist():
                    yield doc_id, digests[i]
        return of_row

    id_type = docs.schema[id_column].dataType.simpleString()
    suspected = cut_lineage(map_rows(
        docs.select(id_column, F.col(text_column).cast("binary")), suspects,
        f"doc_id {id_type}, line binary"))
    repeated = (suspected.groupBy("line")
                .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                     F.max(F.col("doc_id").isNull()).alias("unnamed"))
                .filter("first < last or unnamed and first is not null").select("line", "first"))
    dropped = (suspected.join(repeated, "line").filter("doc_id is null or doc_id > first")
               .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("_dropped")))
    joined = docs.join(dropped, docs[id_column].eqNullSafe(dropped["_of"]), "left").drop(dropped["_of"])
    return add_columns(joined, [F.col(text_column).cast("binary"), F.col("_dropped")],
                       lambda: _cleaned,
                       f"`{text_column}` string, n_lines long, n_dropped long").drop("_dropped")
