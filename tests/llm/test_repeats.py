"""Repeated passages over periodic texts and block borders; filters that grow with their content."""

import random
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from railspark.llm import repeats
from railspark.llm.hash_filter import hash_filter, may_contain, n_blocks
from railspark.session import cut_lineage, stored


def _without_earlier_strings(rows):
    """The texts by brute force, for rows in the order of their ids."""
    first, expected = {}, {}
    for doc, text in rows:
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc)
        gone = {j for i in range(len(text) - 49) if first[text[i:i + 50]] < doc for j in range(i, i + 50)}
        expected[doc] = "".join(c for i, c in enumerate(text) if i not in gone)
    return expected


def test_strings_with_equal_or_swapped_halves(spark):
    draw = random.Random(8)
    # Made-up texts that repeat 25 or 50 characters, cut at any place.
    halves = ["".join(draw.choices("abcd", k=25)) for _ in range(4)]
    rows = []
    for i in range(200):
        parts = ("".join(draw.choices(halves, k=2)) * 3 for _ in range(3))
        rows.append((i, "".join(p[draw.randint(0, 60):draw.randint(61, 150)] + draw.choice("xyz") for p in parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in repeats.cut_repeated_passages(docs).collect()}
    assert found == _without_earlier_strings(rows)


def test_dense_repeats_across_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 64)
    draw = random.Random(3)
    # Made-up texts of two letters, so that strings overlap themselves and each other.
    pool = ["".join(draw.choices("ab", k=draw.randint(20, 200))) for _ in range(12)] + ["a" * 300]
    rows = [(i, "".join(draw.choices(pool, k=draw.randint(0, 6)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in repeats.cut_repeated_passages(docs).collect()} \
        == _without_earlier_strings(rows)


def test_no_documents(spark):
    assert repeats.cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_grows_and_knows_its_own(spark):
    hashes = spark.range(200_000).selectExpr("xxhash64(id) as hash")
    known = hash_filter(hashes)
    assert len(known) == n_blocks(200_000) > n_blocks(1000) == 1
    own = np.array([r.hash for r in hashes.collect()])
    other = np.array([r.hash for r in spark.range(10**6, 10**6 + 50_000).selectExpr("xxhash64(id) as hash").collect()])
    assert may_contain(known, own).all() and may_contain(known, other).mean() < 0.03


@pytest.mark.parametrize("keep", [cut_lineage, lambda df: stored(df, "test")])
def test_shuffle_files_behind_a_stored_copy_leave_the_disk(spark, keep):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    before = shuffled()
    copy = keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert copy.count() == copy.count() == 7
