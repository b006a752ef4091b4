"""The corpus jobs: each applies one operator to a whole table of a folder of tables.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.chunk_dedup import repeated_chunks
from logvault.llm.components import Written
from logvault.llm.decontamination import contaminated_words
from logvault.llm.lexical_search import best_matches
from logvault.llm.ngram_join import similar_documents
from logvault.llm.packing import pack_documents
from logvault.llm.quality import quality_verdicts
from logvault.llm.repeats import repeated_spans
from logvault.llm.sharding import shard_by_bytes
from logvault.llm.token_alignment import align_tokens, score_links
from logvault.llm.token_count import token_counts
from logvault.llm.toxicity import toxicity_scores
from logvault.llm.warc import archive_records, read_records


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), length=2048, with_ids=False)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a 4096-token context."""
    return token_counts(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"), limit=4096)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicates of each document: 4-word shingles, 85 % overlap."""
    return similar_documents(_table(spark, tables_dir, "documents"), width=4, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_verdicts(documents, _table(spark, tables_dir, "labels"), into="found").select("doc_id", "found.*")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in 13-word windows of benchmark items.

    A document is contaminated when at least a twentieth of its words are hit.
    """
    found = contaminated_words(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), width=13)
    n_hit = F.size("hits").cast("bigint")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of each document, in 16 shards of near-equal bytes."""
    placed = shard_by_bytes(_table(spark, tables_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document covered by 200-byte strings that the corpus repeats."""
    found = repeated_spans(_table(spark, tables_dir, "documents"), width=200)
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s[1] - s[0])")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labels.

    ``held_out`` marks the third of all keys whose labels are never looked at.
    """
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scored = toxicity_scores(_table(spark, tables_dir, "documents"), labels, threshold=0.7)
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted", "evidence")


def deduplicated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document in chunks that an earlier document already holds."""
    found = repeated_chunks(_table(spark, tables_dir, "documents"))
    removed = F.expr("aggregate(repeated, 0L, (n, c) -> n + c.size)")
    return found.select("doc_id", "n_bytes", "n_chunks", F.size("repeated").cast("bigint").alias("n_repeated"), removed.alias("n_removed"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, and list the records read back from it."""
    archive = Written(spark, "web_archive")(archive_records(_table(spark, tables_dir, "pages")), "records")
    page = lambda c: F.split(c, ":")[2].try_cast("bigint")
    return read_records(archive).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut each document, and how usual its links are."""
    aligned = align_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = Written(spark, "token_alignment")(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return best_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), top=10)
