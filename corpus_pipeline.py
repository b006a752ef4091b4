"""From raw documents to packed training sequences, one operator per stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns it got; the last returns the places of their tokens in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.components import Written
from logvault.llm.decontamination import contaminated_words
from logvault.llm.ngram_join import similar_documents
from logvault.llm.packing import pack_documents
from logvault.llm.quality import quality_verdicts
from logvault.llm.repeats import without_repeats
from logvault.llm.text_ids import TEXT_ID, with_text_id


def _packed(docs: DataFrame) -> DataFrame:
    """(row, _key, text): all other columns in ``row``, so that they may have any name.

    Rows of one id but different texts are different documents.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    packed = with_text_id(docs.select(row.alias("row"), "text"), "text")
    return packed.select("row", F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", *TEXT_ID).alias("_key"), "text")


def _unpacked(packed: DataFrame, like: DataFrame) -> DataFrame:
    return packed.select(*(F.col("text" if c == "text" else f"row.`{c}`") for c in like.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, among them all with a NULL or short text.

    Repeated rows stay or go together.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text", "doc_id")
    return _unpacked(quality_verdicts(packed, labels, into="found").where("found.kept"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near-duplicates.

    Of repeated rows one stays. Documents without words are no one's duplicates, and a NULL id
    comes after all others.
    """
    packed = _packed(docs)
    others = similar_documents(packed, key="_key", width=5, percent=80).where("_key <> component_id").select("_key").distinct()
    return _unpacked(packed.join(others, "_key", "left_anti").dropDuplicates(["_key"]), docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes and more that other places hold too, and count characters anew.

    All rows stay, even if nothing is left of their text.
    """
    cut = _unpacked(without_repeats(_packed(docs), key="_key", width=200), docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*(f"`{c}`" for c in docs.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more.

    Documents without words stay.
    """
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    packed = _packed(docs)
    hit = contaminated_words(packed, items, key="_key", width=13).where("size(hits) > 0 and 20 * size(hits) >= n_words")
    return _unpacked(packed.join(hit.select("_key").distinct(), "_key", "left_anti"), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents, empty ones and repeated rows included, into sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, length=2048, with_ids=False)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and reread."""
    written = Written(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
