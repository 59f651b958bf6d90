"""Sharding: what jump hashing promises, and slots without gaps."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from railspark.llm import sharding
from railspark.llm.sharding import jump_hash, shard_rows, write_shards

ROWS = [(i, f"text {i}") for i in range(300)] + [(None, None)] * 3 + [(None, "x"), (7, ""), (7, "text 7")]
SCHEMA = "doc_id long, text string"


def test_appended_shards_take_rows_only_into_themselves(spark):
    keys = spark.range(20_000).select(*[jump_hash(F.col("id"), n).alias(f"n{n}") for n in (1, 2, 7, 8, 9, 200)])
    rows = keys.collect()
    assert {r.n1 for r in rows} == {0} and {r.n200 for r in rows} == set(range(200))
    for fewer, more in ((1, 2), (7, 8), (8, 9)):
        moved = [r for r in rows if r[f"n{fewer}"] != r[f"n{more}"]]
        assert all(r[f"n{more}"] == fewer for r in moved)
        assert abs(len(moved) - len(rows) / more) < 0.1 * len(rows) / more
    assert all(abs(n - 2500) < 250 for n in Counter(r.n8 for r in rows).values())


def test_a_key_counts_by_its_text(spark):
    row = spark.range(5, 6).select(jump_hash(F.col("id"), 1000).alias("a"),
                                   jump_hash(F.col("id").cast("string"), 1000).alias("b")).first()
    assert row.a == row.b


def test_slots_have_no_gaps_and_rows_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICES", 3)
    docs = spark.createDataFrame([(*r, i, {"a": i}) for i, r in enumerate(ROWS)],
                                 SCHEMA + ", slice int, SLOT map<string,int>").withColumn("row", F.lit(1))
    result = shard_rows(docs, 5)
    assert result.columns == ["doc_id", "text", "slice", "row", "shard", "slot"]
    rows, slots, shards = result.collect(), defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sorted((r.slice, r.doc_id, r.text) for r in rows if r.doc_id is not None) == \
        sorted((i, *r) for i, r in enumerate(ROWS) if r[0] is not None)
    assert len(rows) == len(ROWS)


def test_written_shards_are_read_one_by_one(spark, tmp_path):
    sharded = shard_rows(spark.createDataFrame(ROWS, SCHEMA), 4)
    write_shards(sharded, f"{tmp_path}/shards")
    for shard in range(4):
        stored = spark.read.parquet(f"{tmp_path}/shards/shard={shard}").orderBy("slot").collect()
        expected = sharded.filter(f"shard = {shard}").drop("shard").orderBy("slot").collect()
        assert stored == expected


def test_no_rows(spark):
    assert shard_rows(spark.createDataFrame([], SCHEMA), 4).count() == 0
