"""Quality rules: plain text counts, and how much a text resembles trusted text.

The resemblance is the mean log-ratio of a text's word n-grams (single words and pairs):
how often trusted texts hold each, against how often they would at the corpus's rate. N-grams
are counted in a table of hashed buckets that grows with the corpus, so that rare n-grams do
not drown common ones. Every text is kept or rejected by one fixed threshold.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from logvault.llm import text as T

#: Trusted documents that the target model is fitted on, at most.
TRUSTED_ROWS = 50_000
#: Texts whose mean log-likelihood ratio is lower than this are rejected. Of labelled texts, good
#: ones lie above -0.3 and poor ones below -0.6.
THRESHOLD = -0.45

#: Buckets that are sent and added up together.
SEGMENT = 1 << 16

SYMBOLS = T.byte_table("#*$%&|<>")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set in each row's stretch."""
    return np.diff(np.append(0, np.cumsum(flags))[at])


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it stood earlier, and whether it stands twice or more."""
    _, first, place, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), dtype=bool)
    again[first] = False
    return again, count[place] > 1


def _salted(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes that are equal within a row only."""
    return hashes + T.mix(np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at)))


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts named in COUNTS for each row of one pass."""
    sums = T.prefix_hash(data)
    starts, ends, rows = T.words(data, offsets, T.PLAIN_WORDS)
    word = T.stretch_hash(sums, starts, ends)

    # A line ends before the next \n, or at its row's end.
    breaks = np.flatnonzero(data == 10)
    begins = np.union1d(offsets[:-1], breaks + 1)
    begins = begins[begins < len(data)]
    line_ends = np.append(breaks, len(data))[np.searchsorted(breaks, begins)]
    line_ends = np.minimum(line_ends, offsets[np.searchsorted(offsets, begins, side="right")])
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, begins)
    begins, line_ends = begins[has_word], line_ends[has_word]
    line_rows = np.searchsorted(begins, offsets)
    again, _ = _seen_before(_salted(T.stretch_hash(sums, begins, line_ends), line_rows))

    repeated = np.zeros(len(word) + 2, dtype=bool)
    grams = T.ngrams(word, 3)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = np.flatnonzero(row[: len(grams)] == row[2:]) if len(grams) else np.zeros(0, np.int64)
    _, twice = _seen_before(grams[inside] + T.mix(row[inside].astype(np.uint64)))
    for k in range(3):
        repeated[inside[twice] + k] = True

    heads = (data & 0xC0) != 0x80
    return [
        np.diff(rows),
        _per_row(T.PLAIN_WORDS[data] & heads, offsets),
        _per_row(SYMBOLS[data], offsets),
        _per_row(again, line_rows),
        _per_row(repeated[: len(word)], rows),
    ]


def text_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and of each pair of neighbours, and the row each belongs to."""
    starts, ends, rows = T.words(data, offsets, T.PLAIN_WORDS)
    word = T.stretch_hash(T.prefix_hash(data), starts, ends)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    pairs = T.ngrams(word, 2)
    inside = row[: len(pairs)] == row[1:] if len(pairs) else np.zeros(0, bool)
    return np.concatenate([word, pairs[inside]]), np.concatenate([row, row[: len(pairs)][inside]])


def table_size(text_bytes: int) -> int:
    """Buckets for the n-grams of a corpus: a power of two that grows with its cube root.

    Distinct n-grams grow more slowly than text, and common ones decide; so the table keeps
    them apart while it stays small enough for every task: 2 ** 24 buckets at 60 GB.
    """
    return 1 << max(16, math.ceil(math.log2(4096 * (text_bytes + 1) ** (1 / 3))))


def ngram_table(docs: DataFrame, trusted: Column, text: str, buckets: int) -> np.ndarray:
    """Two rows of counts: how often all texts, and trusted texts, hold the n-grams of each bucket.

    Every text is counted. A task adds up its texts in a table of its own, and sends it in
    compressed segments that are added up by segment.
    """
    kinds = "segment int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, buckets), dtype=np.uint32)
        for batch in batches:
            good = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in T.passes(batch.column(0)):
                gram, row = text_ngrams(data, offsets)
                gram = (gram & T.U64(buckets - 1)).astype(np.int64)
                for counts, own in zip(held, (gram, gram[good[first + row]])):
                    bucket, n = np.unique(own, return_counts=True)
                    counts[bucket] += n.astype(np.uint32)
        for segment, at in enumerate(range(0, buckets, SEGMENT)):
            own = held[:, at : at + SEGMENT]
            if own.any():
                # Bytes of one place in the number stand together: most are zero.
                packed = zlib.compress(np.ascontiguousarray(own).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([packed], pa.binary())], ["segment", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, packed in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(4, -1).T.copy().view(np.uint32)
                held[segment] = held.get(segment, 0) + own.reshape(2, -1).astype(np.uint64)
        for segment, counts in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["segment", "counts"])

    sent = docs.select(text, trusted.alias("trusted")).mapInArrow(count, kinds)
    total = sent.repartition("segment").mapInArrow(add_up, kinds).toArrow()
    table = np.zeros((2, buckets), dtype=np.float32)
    for segment, counts in zip(total.column(0).to_pylist(), total.column(1).to_pylist()):
        table[:, segment * SEGMENT : (segment + 1) * SEGMENT] = np.frombuffer(counts, dtype=np.uint64).reshape(2, -1)
    return table


def resemblance(gram: np.ndarray, row: np.ndarray, good: np.ndarray, table: np.ndarray, share: float) -> np.ndarray:
    """Mean log-ratio of the n-grams of each row of one pass; 0 for rows without words.

    An n-gram's ratio is (target + 1) / (expected + 1), where ``expected`` is its count in the
    corpus times the trusted share of all n-grams. The own n-grams of a text that is not
    trusted are left out of its counts, so that what no other text holds says nothing.
    """
    bucket = (gram & T.U64(table.shape[1] - 1)).astype(np.int64)
    cell, n = np.unique(row * table.shape[1] + bucket, return_counts=True)
    row, bucket = cell // table.shape[1], cell % table.shape[1]
    corpus, target = np.maximum(table[0, bucket] - np.where(good[row], 0, n), 0.0), table[1, bucket]
    total = np.bincount(row, weights=n * np.log((target + 1) / (corpus * share + 1)), minlength=len(good))
    return total / np.maximum(np.bincount(row, weights=n, minlength=len(good)), 1)


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, into: str = "_quality"
) -> DataFrame:
    """``docs`` with one more column: a struct of the text counts, base_failed, llr and kept.

    ``labels`` (key, quality) names trusted documents with quality 1; at most TRUSTED_ROWS
    of them, chosen by hash, form the target model. A NULL or wordless text counts zero
    words and fails the base rules. Repeated rows are judged alike, and other columns may have
    any name but ``into``. An empty table gives no rows.
    """
    trusted = (
        labels.where("quality = 1").select(F.col(key).alias("_trusted")).where("_trusted is not null").distinct()
        .orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED_ROWS)
    )
    # The marks travel in a column of their own, whatever the others are called.
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    marked = marked.join(F.broadcast(trusted), F.col("key") == F.col("_trusted"), "left").select("row", "text", F.col("_trusted").isNotNull().alias("trusted"))
    text_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    table = ngram_table(marked, F.col("trusted"), "text", table_size(text_bytes))
    share = float(table[1].sum(dtype=np.float64) / max(table[0].sum(dtype=np.float64), 1.0))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    found = StructType([StructField(n, LongType()) for n in COUNTS] + [StructField("base_failed", BooleanType()), StructField("llr", DoubleType()), StructField("kept", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column(2).to_numpy(zero_copy_only=False)
            for first, data, offsets in T.passes(batch.column(1)):
                n_rows = len(offsets) - 1
                counts = text_counts(data, offsets)
                failed = (counts[0] < 50) | (100 * counts[4] > 50 * counts[0])
                llr = resemblance(*text_ngrams(data, offsets), good[first : first + n_rows], shared.value, share)
                columns = [*(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(llr), pa.array(~failed & (llr >= threshold))]
                verdicts = pa.StructArray.from_arrays(columns, found.names)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n_rows), verdicts], ["row", "found"])

    judged = marked.mapInArrow(run, StructType([marked.schema["row"], StructField("found", found)]))
    return judged.select("row.*", F.col("found").alias(into))
