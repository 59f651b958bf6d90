"""Stages of the corpus pipeline on made-up documents with nulls and repeated ids."""

import random

import pytest

import corpus_pipeline
from railspark.llm import bpe

draw = random.Random(11)
SCHEMA = "doc_id long, text string, lang string, row int, text_digest int"


def prose(n):
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "van", "su"], k=3)) for _ in range(n))


FIRST, SECOND, THIRD, FOURTH = (prose(60) for _ in range(4))


@pytest.fixture
def folder(spark, tmp_path):
    """A folder with labels and a benchmark."""
    spark.createDataFrame([(1, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, FOURTH), (2, None)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def made(spark, rows):
    return spark.createDataFrame([(i, text, "xx", 1, n) for n, (i, text) in enumerate(rows)], SCHEMA)


def test_each_group_of_near_duplicates_keeps_one_text(spark, folder):
    rows = [(1, FIRST), (3, FIRST + " end"), (3, SECOND), (3, SECOND), (None, FIRST), (None, THIRD),
            (None, THIRD), (None, THIRD + " end"), (8, None), (8, ""), (9, None), (9, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, made(spark, rows), folder)
    assert kept.columns == ["doc_id", "text", "lang", "row", "text_digest"]
    found = [(r.doc_id, r.text) for r in kept.collect()]
    third = [row for row in found if row[1] and row[1].startswith(THIRD)]
    assert len(third) == 1 and third[0][0] is None
    assert sorted(set(found) - set(third), key=str) == sorted(
        [(1, FIRST), (3, SECOND), (8, None), (8, ""), (9, None)], key=str)
    assert len(found) == 6


def test_stages_keep_clean_rows_and_columns(spark, folder):
    rows = [(1, FIRST), (2, "x " + FOURTH), (2, SECOND), (None, None), (5, "")]
    docs = made(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        found = {(r.doc_id, r.text or "") for r in result.collect()}
        expected = {(i, text or "") for i, text in rows}
        if name == "benchmark decontamination":
            expected.remove((2, "x " + FOURTH))
        assert found == expected, name
        assert result.columns[:5] == docs.columns or name == "tokens"
    assert result.filter("not round_trip").count() == 0


def test_stages_take_no_rows(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, made(spark, []), folder).count() == 0


def test_both_ways_in_one_pass_equal_two(spark):
    with open(corpus_pipeline.vocabulary_file(), encoding="utf-8") as file:
        definition = file.read()
    texts = spark.createDataFrame([(FIRST,), (None,), ("",), ("  é\n\n x  ",), ("q" * 5000,)], "text string")
    one = bpe.encode_and_decode(texts, definition).collect()
    assert one == bpe.decode(bpe.encode(texts, definition), definition).collect()
    assert [r.decoded for r in one] == [r.text or "" for r in one]
    unknown = spark.createDataFrame([([10**9],)], "token_ids array<int>")
    assert bpe.decode(unknown, definition).first().decoded == ""
