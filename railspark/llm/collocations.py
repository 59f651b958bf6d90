r"""Phrases whose words occur together more often than their parts suggest.

Frequent phrases are found by partitioning (the SON method).  A phrase that occurs
``support`` times in all must occur ``support / SHARDS`` times in one of ``SHARDS`` parts of
the documents.  Each part is mined completely at that lower support, length by length: a
phrase can only be frequent there if its shorter phrases are.  What is frequent in any part
is then counted exactly over all documents.

A part is shared out among many tasks.  With one part per task the lower support would fall
to one as the documents grow, and nothing would be left out.

Mining compares 64-bit hashes, where a clash can only add a candidate; the final count
compares the phrases themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railspark.llm.words import hashed, run_hashes
from railspark.session import cut_lineage

SHARDS = 4
# Bytes of text that a task holds as single words.
BLOCK_BYTES = 1 << 23
# Bits of the filter per candidate, and the most in all (128 MB).  A fuller filter lets more
# phrases through to the final count, which drops them.
BITS_EACH = 16
MOST_BITS = 1 << 30
# Slices of a group that are ranked apart before the best of each are ranked together.
SLICES = 64

_END = b"\n"
# A-Z in lower case; what separates pieces becomes a line feed, and a tab a space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b".,;:!?\x0b\x0c\r" + b"\t",
                         b"abcdefghijklmnopqrstuvwxyz" + _END * 9 + b" ")


def _word_blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The words of all texts in blocks, with ``_END`` after each piece."""
    plain = (_END.join(texts) + _END).translate(_PLAIN)
    start = 0
    while start < len(plain):
        end = plain.find(_END, min(start + BLOCK_BYTES, len(plain) - 1)) + 1
        yield [w for w in plain[start:end].replace(_END, b" \n ").split(b" ") if w]
        start = end


def _starts(hashes: np.ndarray, length: int) -> np.ndarray:
    """Which words start a phrase of ``length`` words within a piece."""
    ends = np.concatenate([[0], np.cumsum(hashes == np.uint64(xxh3_64_intdigest(_END)))])
    return ends[length:] == ends[:-length]


def _places(phrases: np.ndarray, bits: int) -> list[np.ndarray]:
    """The two bits of each phrase in a filter of ``bits`` bits (a power of two)."""
    mask = np.uint64(bits - 1)
    return [(phrases & mask).astype(np.int64), (phrases >> np.uint64(32) & mask).astype(np.int64)]


def _known(phrases: np.ndarray, packed: bytes) -> np.ndarray:
    """Which phrases a filter may hold."""
    bits = np.frombuffer(packed, np.uint8)
    first, second = (bits[p >> 3] >> (p & 7).astype(np.uint8) & 1
                     for p in _places(phrases, 8 * len(bits)))
    return (first & second).astype(bool)


def _candidates(hashes: np.ndarray, seed: int, filters: list, length: int) -> tuple:
    """Places and hashes of phrases of ``length`` words whose shorter phrases are all known.

    ``filters`` holds the filters of 2, 3 ... words; those of up to ``length`` words apply.
    """
    places = np.flatnonzero(_starts(hashes, length)) if len(hashes) >= length \
        else np.empty(0, np.int64)
    for size, known in enumerate(filters[:length - 1], 2):
        runs = run_hashes(hashes, size) ^ np.uint64(seed)
        for offset in range(length - size + 1):
            places = places[_known(runs[places + offset], known.value)]
    return places, (run_hashes(hashes, length) ^ np.uint64(seed))[places]


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[bytes]]]:
    """Blocks of words with the group of their documents."""
    for batch in batches:
        texts: dict[bytes, list[bytes]] = {}
        for group, text in zip(*(c.to_pylist() for c in batch.columns)):
            texts.setdefault(group, []).append(text)
        for group, own in texts.items():
            for words in _word_blocks(own):
                yield group, words


def _mine(filters: list, length: int) -> Callable:
    """For ``mapInArrow``: hashes and counts of the phrases of ``length`` words."""
    def run(batches):
        for group, words in _by_group(batches):
            _, found = _candidates(hashed(words), xxh3_64_intdigest(group), filters, length)
            phrases, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(counts)],
                                             names=["phrase", "n"])
    return run


def _count(filters: list, longest: int) -> Callable:
    """For ``mapInArrow``: counts of all words and of the candidates.

    A row without a phrase has the number of words.
    """
    def run(batches):
        for group, words in _by_group(batches):
            counts: Counter = Counter(words)
            counts[None] = len(words) - counts.pop(_END, 0)
            hashes, seed = hashed(words), xxh3_64_intdigest(group)
            for length in range(2, longest + 1):
                places, _ = _candidates(hashes, seed, filters, length)
                counts.update(b" ".join(words[i:i + length]) for i in places.tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * len(counts), pa.binary()), pa.array(counts.keys(), pa.binary()),
                 pa.array(counts.values(), pa.int64())], names=["group", "phrase", "n"])
    return run


def _filter(phrases: DataFrame):
    """A Bloom filter of the hashes in the only column, sent to all executors."""
    bits = 1 << 15
    while bits < min(BITS_EACH * phrases.count(), MOST_BITS):
        bits *= 2
    places = phrases.select(F.explode(F.array(
        F.col("phrase").bitwiseAND(bits - 1),
        F.shiftrightunsigned("phrase", 32).bitwiseAND(bits - 1))).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number(F.col("place") + 1).alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") + 1)).alias("bits"))
    packed = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        packed[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(packed.tobytes())


def frequent_phrases(texts: DataFrame, support: int, longest: int) -> DataFrame:
    """Words and phrases of up to ``longest`` words that occur ``support`` times in a group.

    ``texts`` has two binary columns without nulls, the group and the text.  Returns
    ``group``, ``phrase`` and ``n``; the row without a phrase has the group's number of words.
    """
    filters: list = []
    for length in range(2, longest + 1):
        mined = texts.mapInArrow(_mine(filters, length), "phrase long, n long")
        shard = (F.spark_partition_id() % SHARDS).alias("shard")
        local = mined.groupBy(shard, "phrase").agg(F.sum("n").alias("n"))
        frequent = local.filter(F.col("n") * SHARDS >= support).select("phrase").distinct()
        filters.append(_filter(cut_lineage(frequent)))
    counted = texts.mapInArrow(_count(filters, longest), "group binary, phrase binary, n long")
    return counted.groupBy(F.col("group").cast("string").alias("group"),
                           F.col("phrase").cast("string").alias("phrase")) \
        .agg(F.sum("n").alias("n")).filter((F.col("n") >= support) | F.col("phrase").isNull())


def _parts(words: Column, shortest: int) -> Column:
    """All shorter phrases of ``words`` that have at least ``shortest`` words."""
    sizes = F.sequence(F.lit(shortest), F.size(words) - 1)
    return F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1),
        lambda start: F.array_join(F.slice(words, start, size), " "))))


def collocations(docs: DataFrame, group_column: str = "lang", text_column: str = "text",
                 support: int = 10, longest: int = 3, covered_percent: int = 50,
                 most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words in each group of documents.

    Returns the group, ``rank`` (from 1 on), ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its first part and of the rest), ``n`` (all words of the group) and
    ``score``: a * a / (l * r) in millionths, rounded down, at the cut where it is lowest (the
    first such cut).  Ranks go by score, occurrences (both descending) and phrase.

    Phrases do not reach across ``.,;:!?`` or line ends; words are separated by spaces and
    tabs, and A-Z count as lower case.  Overlapping occurrences all count.  Left out are
    phrases with fewer than ``support`` occurrences, and those that lie inside a longer one
    with at least ``covered_percent`` of their occurrences.

    Null texts are empty.  Documents whose group is null form a group of their own.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    named = F.col(f"`{group_column}`").cast("string")
    texts = docs.select(F.when(named.isNull(), "-").otherwise(F.concat(F.lit("+"), named))
                        .cast("binary").alias("group"),
                        F.col(f"`{text_column}`").cast("binary").alias("text")).filter("text is not null")
    counts = cut_lineage(frequent_phrases(texts, support, longest))
    phrases = counts.filter("instr(phrase, ' ') > 0") \
        .select("group", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    longer = phrases.filter(F.size("words") > 2) \
        .select("group", F.explode(_parts(F.col("words"), 2)).alias("phrase"), "a") \
        .groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["group", "phrase"], "left") \
        .filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    cuts = kept.select("group", "phrase", "a", "words", F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("group", "phrase", "a", "cut",
                       F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("group", F.col("phrase").alias(part), F.col("n").alias(count)),
                         ["group", part])
    score = F.expr("cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))"
                   " div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = cuts.withColumn("score", score).groupBy("group", "phrase", "a") \
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")) \
        .select("group", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SLICES))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("group", part).orderBy(*order))) \
        .filter(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))
                           .cast("long")).filter(F.col("rank") <= most)
    totals = counts.filter("phrase is null").select("group", "n")
    group = F.when(F.col("group") != "-", F.substr("group", F.lit(2)))
    return best.join(totals, "group").select(
        group.cast(docs.schema[group_column].dataType).alias(group_column),
        "rank", "phrase", "a", "l", "r", "n", "score")
