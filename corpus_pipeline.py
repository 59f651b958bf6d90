"""From raw documents to tokens: five filtering and encoding stages in a row.

Each stage takes (spark, docs, folder of tables) and returns the documents that go on;
``run`` writes each stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm import bpe
from railspark.llm.decontamination import benchmark_hits
from railspark.llm.line_dedup import drop_repeated_lines
from railspark.llm.near_duplicates import near_duplicates
from railspark.llm.queries import TOXIC_SCORE, read, vocabulary_file
from railspark.llm.toxicity import fit_toxicity, score_toxicity
from railspark.session import new_work_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns put aside, so that no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns that ``docs`` has; its number of characters follows the text."""
    columns = {c: F.col(c if c in ("doc_id", "text") else f"_others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("text").isNotNull(), F.char_length("text")) \
            .cast(docs.schema["n_chars"].dataType)
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learnt from the labels does not take as toxic."""
    model = fit_toxicity(docs.select("doc_id", "text"), read(spark, sf_dir, "labels"))
    scored = score_toxicity(_packed(docs), model)
    return _unpacked(scored.filter(F.col("score") < TOXIC_SCORE), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that a document with a smaller id has too."""
    return _unpacked(drop_repeated_lines(_packed(docs)), docs)


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a folder of their own, so that Spark plans joins by their real size."""
    path = f"{new_work_dir(rows.sparkSession, 'corpus_pipeline')}/rows.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by id and text, so texts that share an id are judged each on its own.
    Rows without an id come after all others.  Repeated rows become one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.xxhash64("text").alias("digest"), F.col("text").isNull().alias("empty"))
    groups = near_duplicates(docs.select(row.alias("row"), "text"), "row")
    decided = _stored(groups.groupBy("row").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
                      .filter("not kept or n > 1"))
    marked = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    once = marked.join(decided.select("row"), "row", "left_anti")
    repeated = marked.join(decided.filter("kept").select("row"), "row", "left_semi").dropDuplicates(["row"])
    return once.union(repeated).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    hits = benchmark_hits(_packed(docs), read(spark, sf_dir, "benchmark"))
    return _unpacked(hits.filter("n_hit = 0"), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and whether these decode to the same text."""
    definition = bpe.read_definition(spark, vocabulary_file())
    both = bpe.encode_and_decode(docs, definition)
    return both.withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))) \
        .drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents below ``sf_dir``."""
    docs, folder = read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
