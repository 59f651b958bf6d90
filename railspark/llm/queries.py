"""Text operations as jobs: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm import bpe
from railspark.llm.collocations import collocations
from railspark.llm.decontamination import benchmark_hits
from railspark.llm.hamming import nearest_codes, sign_code
from railspark.llm.language import fit_languages, identify_language
from railspark.llm.line_dedup import drop_repeated_lines
from railspark.llm.near_duplicates import near_duplicates
from railspark.llm.repeats import cut_repeated_passages
from railspark.llm.sharding import jump_hash, shard_rows
from railspark.llm.toxicity import fit_toxicity, score_toxicity
from railspark.llm.url_rules import ALLOW, BLOCK, HostRule, judge_urls
from railspark.sources.tables import table_path

SHARDS = 40

# Documents whose toxicity score reaches this are taken as toxic.
TOXIC_SCORE = 0.7

URL_RULES = [HostRule(BLOCK, "net", "/"), HostRule(ALLOW, "example.net", "/en/"),
             HostRule(BLOCK, "example.com", "/de/"), HostRule(ALLOW, "org", "/fr/")]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a folder."""
    return spark.read.parquet(table_path(root, name))


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def fold(folds: int) -> Column:
    """A document's fold, by its id: the same in every table and run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def vocabulary_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.75."""
    return near_duplicates(read(spark, root, "documents")) \
        .select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    hits = benchmark_hits(read(spark, root, "documents").select("doc_id", "text"),
                          read(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       sha256(F.array_join("items", ",")).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Every document's lines, counted, and a digest of what line deduplication keeps."""
    kept = drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, counted, with digests of their ids and of the decoded text."""
    definition = bpe.read_definition(spark, vocabulary_file())
    docs = read(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.encode_and_decode(docs, definition)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         sha256(ids).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out of the training."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    known = docs.filter(~held_out & F.col("lang").isNotNull())
    model = fit_languages(known.select("doc_id", "text"), known.select("doc_id", F.col("lang").alias("label")))
    return identify_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out of the training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = fit_toxicity(docs, read(spark, root, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, and by which curated rule."""
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), URL_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the nearest sign codes, for every fiftieth embedding."""
    codes = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"),
                                                   sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.filter("id % 50 = 0"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    kept = cut_repeated_passages(read(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more is appended."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        jump_hash(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    docs = read(spark, root, "documents").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return collocations(docs)
