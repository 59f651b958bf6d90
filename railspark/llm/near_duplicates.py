"""Near-duplicate documents: circulant MinHash, banding and exact verification.

A document is the set of its distinct runs of five words.  Two documents are
linked when the Jaccard similarity of their sets reaches the threshold, and
documents that links connect form a group.

1. Documents with equal sets are one class, however many there are; all later
   steps work on classes.
2. Two fixed permutations give the whole signature: the first scatters the set,
   the second is shifted by one place for each further coordinate, and each
   coordinate is the smallest value of the set under it.
3. Four coordinates make a band.  Classes that share a band are candidates: at a
   similarity of 0.75, 32 bands miss a pair once in about 200,000.
4. In each bucket of a band every class is first compared with one class of the bucket
   only, then the classes that are not linked to it with another one.  Groups grow from
   the confirmed links.  So thousands of copies in a bucket cost a few comparisons each.
5. What is still apart is measured against the most typical class of its bucket: which of
   that class's elements it lacks, and how many others it has.  Two classes that differ from
   the typical one in different places are no more alike than these counts say, so only
   pairs that may share enough are compared, and no link between groups is lost.
6. Comparisons count the common elements of the full sets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from railspark.llm.arrow import map_rows
from railspark.llm.components import connected_components
from railspark.llm.words import shingles
from railspark.session import cut_lineage

BANDS = 32
BAND_WIDTH = 4
SHINGLE_WORDS = 5
# Rounds of comparisons with one class of each bucket.
STAR_ROUNDS = 2
# Two classes are compared pair by pair only if two bits of at least this many of the
# 128 coordinates agree. At a similarity of 0.75 that holds for 104 on average, and 5
# standard deviations less are 82.
LEAST_AGREEING = 82
# Elements handled at once, which bounds memory for very long texts.
BLOCK = 4096


def _scattered(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of all 32-bit values."""
    values = values ^ (values >> np.uint32(16))
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> np.uint32(13)
    values *= np.uint32(0xC2B2AE35)
    values ^= values >> np.uint32(16)
    return values


def signature(elements: np.ndarray, size: int = BANDS * BAND_WIDTH) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set of 64-bit hashes."""
    first = _scattered((elements >> np.uint64(32)).astype(np.uint32))
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(first), BLOCK):
        places = first[None, start:start + BLOCK] - shifts
        np.minimum(least, _scattered(places ^ np.uint32(0x5BD1E995)).min(axis=1), out=least)
    return least


def _described(doc_id, text):
    """The document's set digest, set size, band keys and sketch (two bits of each coordinate)."""
    elements = shingles(text, SHINGLE_WORDS)
    if not len(elements):
        yield doc_id, None, 0, None, None
        return
    coordinates = signature(elements)
    bands = coordinates.reshape(BANDS, BAND_WIDTH)
    keys = [xxh3_64_intdigest(row.tobytes(), seed=i) - 2**63 for i, row in enumerate(bands)]
    short = _scattered(coordinates.copy())
    sketch = np.packbits([(short & np.uint32(bit)).astype(bool) for bit in (1, 2)])
    yield (doc_id, xxh3_128_digest(elements.tobytes()), len(elements), keys,
           sketch.view(np.int64).tolist())


def _compared(share: int, a, b, text_a, text_b):
    """The pair, if its sets reach ``share`` hundredths of similarity."""
    one, other = shingles(text_a, SHINGLE_WORDS), shingles(text_b, SHINGLE_WORDS)
    both = len(np.intersect1d(one, other, assume_unique=True))
    if 100 * both >= share * (len(one) + len(other) - both):
        yield a, b


def _measured(a, b, text_a, text_b):
    """The size of a, the number of elements that b has of it, and those it lacks, as bits."""
    one, other = shingles(text_a, SHINGLE_WORDS), shingles(text_b, SHINGLE_WORDS)
    lacking = np.zeros(-len(one) % 64 + len(one), bool)
    lacking[:len(one)] = ~np.isin(one, other, assume_unique=True)
    yield a, b, len(one), len(one) - int(lacking.sum()), np.packbits(lacking).view(np.int64).tolist()


def _elements(digest, text):
    for element in shingles(text, SHINGLE_WORDS).view(np.int64).tolist():
        yield digest, element


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, share: int) -> DataFrame:
    """The pairs of classes (a, b) that are similar enough on their full sets."""
    return cut_lineage(map_rows(_with_texts(pairs, texts), lambda: partial(_compared, share),
                                "a binary, b binary"))


def _comparable(share: int) -> Column:
    """Whether l and r can be similar enough, by what is known without their texts.

    They have no more elements in common than either shares with any class.
    """
    common = F.least("l.n_shared", "r.n_shared")
    differing = sum(F.bit_count(F.expr(
        f"(l.sketch[{i}] ^ r.sketch[{i}]) | (l.sketch[{i + 2}] ^ r.sketch[{i + 2}])"))
        for i in (0, 1))
    return ((common * 100 >= (F.col("l.n") + F.col("r.n") - common) * share)
            & (differing <= BANDS * BAND_WIDTH - LEAST_AGREEING))


def _may_share_enough(share: int) -> Column:
    """Whether l and r can be similar enough, by how they differ from their bucket's typical class.

    With a typical set of t elements, of which l and r lack some and beside which they have
    others, they are similar enough if
    (100 + share) * (lacked by both + others of both)
    >= 100 * (lacked by l + by r) + share * (others of l + of r) - (100 - share) * t.
    """
    def lacked(side):
        return F.col(f"{side}.typical_n") - F.col(f"{side}.common")

    def others(side):
        return F.col(f"{side}.n") - F.col(f"{side}.common")

    def shared_others(side):
        return F.greatest(F.col(f"{side}.n_shared") - F.col(f"{side}.common"), F.lit(0))

    needed = (100 * (lacked("l") + lacked("r")) + share * (others("l") + others("r"))
              - (100 - share) * F.col("l.typical_n"))
    both_others = F.least(shared_others("l"), shared_others("r"))
    both_lack = F.aggregate(
        F.zip_with("l.lacking", "r.lacking", lambda x, y: F.bit_count(x.bitwiseAND(y))),
        F.lit(0), lambda total, n: total + n)
    return ((needed <= (100 + share) * (F.least(lacked("l"), lacked("r")) + both_others))
            & (needed <= (100 + share) * (both_lack + both_others)))


def _apart(members: DataFrame, grouped: DataFrame | None) -> DataFrame:
    """Members of the buckets that hold more than one group, with their groups."""
    if grouped is None:
        return members.withColumn("component", F.col("set"))
    placed = (members.join(grouped, F.col("set") == F.col("node"), "left")
              .select("band", "set", F.coalesce("component", "set").alias("component")))
    several = (placed.groupBy("band")
               .agg(F.min("component").alias("x"), F.max("component").alias("y"))
               .filter("x < y").select("band"))
    return placed.join(several, "band")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    share: int = 75) -> DataFrame:
    """The near-duplicate group of every document.

    ``share`` is the least similarity in hundredths.  The result has one row per row
    of ``docs``: the id column, ``n_shingles`` (size of its set), ``component_id``
    (the smallest id in its group), ``kept`` (whether it is that document) and
    ``set_digest`` (equal for equal sets).

    Texts that are null, empty or without words have an empty set, are linked with
    nothing and are kept.  Rows that repeat an id are judged by their own text each.
    A null id sorts before no other: its row takes the smallest id of its group, and
    stays null and kept if the group has none.  Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    described = cut_lineage(map_rows(
        source.select("doc_id", F.col("text").cast("binary")), lambda: _described,
        f"doc_id {id_type}, set binary, n long, bands array<long>, sketch array<long>"))

    classes = cut_lineage(
        described.filter("set is not null").groupBy("set")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
             F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    banded = classes.select("set", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("set").alias("x"), F.max("set").alias("y"))
              .filter("x < y").select("band"))
    members = cut_lineage(banded.join(shared, "band"))

    needed = classes.select("set", "doc_id").join(members, "set", "left_semi")
    texts = cut_lineage(
        source.join(needed, source.doc_id.eqNullSafe(needed.doc_id))
        .select("set", F.col("text").cast("binary").alias("text"))
        .transform(lambda rows: map_rows(rows, lambda: _own_text, "set binary, text binary"))
        .dropDuplicates(["set"]))

    links = grouped = None
    for turn in range(STAR_ROUNDS):
        apart = _apart(members, grouped)
        center = F.min_by(F.struct("set", "component"), F.xxhash64("set", F.lit(turn)))
        stars = (apart.join(apart.groupBy("band").agg(center.alias("center")), "band")
                 .filter("component <> center.component")
                 .select(F.col("center.set").alias("a"), F.col("set").alias("b")).distinct())
        found = _confirmed(stars, texts, share)
        links = found if links is None else links.union(found)
        # Until all links are known, a class is placed with the smallest one it is linked to.
        grouped = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))

    grouped = cut_lineage(connected_components(links))
    rest = cut_lineage(_apart(members, grouped))
    own = (map_rows(texts.join(rest, "set", "left_semi"), lambda: _elements,
                    "set binary, element long")
           .groupBy("element").agg(F.min("set").alias("set"), F.count("*").alias("classes"))
           .filter("classes = 1").groupBy("set").agg(F.count("*").alias("n_own")))
    facts = cut_lineage(
        classes.join(rest.select("set").distinct(), "set").join(own, "set", "left")
        .select("set", "n", "sketch", F.expr("n - coalesce(n_own, 0)").alias("n_shared")))
    rest = rest.join(facts, "set")

    # The class with the fewest elements of its own is the most typical one of a bucket.
    typical = cut_lineage(rest.groupBy("band").agg(
        F.min_by("set", F.struct(F.col("n") - F.col("n_shared"), -F.col("n"), "set")).alias("typical")))
    measured = cut_lineage(map_rows(
        _with_texts(rest.join(typical, "band").select(F.col("typical").alias("a"), F.col("set").alias("b")).distinct(),
                    texts),
        lambda: _measured, "typical binary, set binary, typical_n long, common long, lacking array<long>"))
    near = (measured.join(classes.select("set", "n"), "set")
            .filter((F.col("typical") != F.col("set"))
                    & (100 * F.col("common") >= share * (F.col("typical_n") + F.col("n") - F.col("common")))))
    # Groups that are known already stand for their links.
    links = grouped.union(near.select("typical", "set"))
    grouped = cut_lineage(connected_components(links))
    rest = cut_lineage(_apart(rest.select("band", "set"), grouped)
                       .join(facts, "set").join(typical, "band").join(measured, ["typical", "set"]))
    pairs = (rest.alias("l").join(rest.alias("r"), (F.col("l.band") == F.col("r.band"))
                                  & (F.col("l.component") < F.col("r.component"))
                                  & _comparable(share) & _may_share_enough(share))
             .select(F.col("l.set").alias("a"), F.col("r.set").alias("b")).distinct())
    found = _confirmed(pairs, texts, share)
    if not found.isEmpty():
        grouped = connected_components(grouped.union(found))

    named = (classes.select("set", "doc_id").join(grouped, F.col("set") == F.col("node"))
             .select("set", "doc_id", "component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = (classes.select("set", F.col("doc_id").alias("own"))
              .join(named.join(smallest, "component").select("set", "component_id"), "set", "left")
              .select("set", F.coalesce("component_id", "own").alias("component_id")))
    result = described.select("doc_id", "set", "n").join(of_set, "set", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(F.col("doc_id").alias(id_column), F.col("n").alias("n_shingles"),
                         component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"),
                         F.col("set").alias("set_digest"))


def _own_text(digest, text):
    """The row, if the text has the set of this digest (ids may repeat)."""
    if xxh3_128_digest(shingles(text, SHINGLE_WORDS).tobytes()) == digest:
        yield digest, text
