"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.llm import (
    byte_bpe,
    edit_fingerprint,
    id_files,
    importance_resample,
    license_scan,
    line_dedup,
    prefix_trie,
    shingle_join,
    source_mix,
    toxicity,
    vector_search,
    voronoi_join,
)
from revtrail.llm.storage import new_folder, stored
from revtrail.llm.token_rollup import TokenRollup


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose sets of 4-word shingles overlap by 85 percent, as components."""
    return shingle_join.similar_documents(table(spark, tables_dir, "documents"), width=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to weighted source shares takes."""
    return source_mix.mix_sources(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text decoded from them, as digests."""
    return byte_bpe.encoding_digests(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the documents by source, language and tokenizer.

    Three batches lead to them: all documents are counted; those in other languages than
    English are counted again with a vocabulary for many languages, which replaces their
    first counts; and those labelled as of low quality are deleted.
    """
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))

    def counted(rows: DataFrame, tokenizer: str) -> DataFrame:
        return byte_bpe.token_counts(rows, tokenizer_file(f"{tokenizer}.tiktoken")).withColumn("tokenizer", F.lit(tokenizer))

    rollup = TokenRollup(spark, new_folder(spark, "token-rollup"))
    rollup.apply("all", counted(docs, "byte_bpe_50k"))
    rollup.apply("other languages", counted(docs.where("lang != 'en'"), "byte_bpe_multi_50k"))
    dropped = labels.where("quality = 0").select("doc_id").distinct()
    rollup.apply("low quality", dropped.select(
        "doc_id", *[F.lit(None).cast("string").alias(c) for c in ("source", "lang", "tokenizer")], F.lit(None).cast("long").alias("n_tokens")))
    return rollup.totals()


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector id."""
    return vector_search.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit-distance fingerprints of the documents, each held against an edited text."""
    return edit_fingerprint.fingerprints(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.score(docs, labels, ~held_out).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"), F.col("toxicity_evidence").alias("evidence"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of any document."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, by family."""
    return license_scan.scan(table(spark, tables_dir, "documents"))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents, written to packed files and read back from them."""
    return id_files.id_file_summary(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products for every fiftieth vector id."""
    return voronoi_join.top_scores(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of all documents, and the tenth drawn for its likeness to the benchmark texts."""
    return importance_resample.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def trie_of_conversations(conversations: DataFrame, most: int = prefix_trie.TASK_NODES) -> DataFrame:
    """The prefix trie of conversations that take up to three first turns from another one.

    In each run of twenty ids, the first conversation lends its opening to the others; how
    many turns a conversation takes depends on a checksum of its id.
    """
    turns = stored(prefix_trie.numbered_turns(conversations), "numbered-turns")
    rebuilt = prefix_trie.share_openings(turns, F.col("conv_id") - F.col("conv_id") % 20, F.crc32(F.col("conv_id").cast("string")) % 4)
    return prefix_trie.prefix_trie(rebuilt, turns.select("conv_id").distinct(), most)


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct opening of the conversations, with totals for all that follow it."""
    return trie_of_conversations(table(spark, tables_dir, "conversations"))
