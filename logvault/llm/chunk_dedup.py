"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of each text and ends a chunk wherever some of its bits are
zero. Boundaries depend only on the few bytes before them, so a passage gets the same chunks
in any surroundings, but for its edges. Of chunks with equal digests the first one stays.
Chunks are small, so single ones repeat by chance; only long runs of repeated ones count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvault.llm import text as T
from logvault.llm.components import Written

#: A boundary depends on the last WINDOW bytes and comes every 2**BITS bytes on average, but
#: at least SHORTEST and at most LONGEST after the one before.
WINDOW, BITS, SHORTEST, LONGEST = 16, 4, 24, 1024
BOUNDARY = np.uint64((1 << BITS) - 1 << WINDOW - BITS)
#: Bytes of adjacent repeated chunks that count as a repeated passage, at least.
LEAST_RUN = 80
GEAR = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CHUNKS = "array<struct<start:bigint,size:int,digest_a:bigint,digest_b:bigint>>"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """hash[i] = (hash[i-1] << 1) + GEAR[data[i]]: its lowest WINDOW bits depend on the last WINDOW bytes."""
    out, reach = GEAR[data], 1
    while reach < WINDOW:
        out[reach:] = out[reach:] + (out[:-reach] << np.uint64(reach))
        reach *= 2
    return out


def chunk_ends(data: np.ndarray) -> list[int]:
    """Ends of the chunks of one text."""
    ends, last = [], 0
    for cut in [*(np.flatnonzero(gear_hash(data) & BOUNDARY == 0) + 1).tolist(), len(data)]:
        while cut - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if cut - last >= SHORTEST or cut == len(data) > last:
            last = cut
            ends.append(last)
    return ends


def _chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, offsets, columns = [], [0], []
            sizes = []
            for _, data, rows in T.passes(batch.column(1)):
                own, begins = [], []
                for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
                    stops = [a + e for e in chunk_ends(data[a:b])] if b > a else []
                    own += stops
                    begins += [a, *stops[:-1]] if stops else []
                    ends += [x - a for x in ([a, *stops[:-1]] if stops else [])]
                    offsets.append(offsets[-1] + len(stops))
                    sizes.append(b - a)
                start, stop = np.array(begins, np.int64), np.array(own, np.int64)
                one = T.stretch_hash(T.prefix_hash(data), start, stop)
                two = T.stretch_hash(T.prefix_hash(data ^ np.uint8(0x5A)), start, stop)
                columns.append((stop - start, one, two))
            size, one, two = (np.concatenate(c) for c in zip(*columns)) if columns else (np.zeros(0, np.int64),) * 3
            chunk = pa.StructArray.from_arrays(
                [pa.array(ends, pa.int64()), pa.array(size, pa.int32()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                ["start", "size", "digest_a", "digest_b"],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), chunk)], ["key", "n_bytes", "chunks"]
            )

    return docs.select(key, text).mapInArrow(run, f"key {kind}, n_bytes bigint, chunks {CHUNKS}")


def _long_runs(rows: DataFrame) -> DataFrame:
    """(row, n_bytes, repeated) with only those chunks whose run is long or the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = batch.column(2).flatten()
            start, size = (chunk.field(k).to_numpy() for k in (0, 1))
            count = batch.column(2).value_lengths().to_numpy()
            row = np.repeat(np.arange(len(count)), count)
            fresh = np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + size[:-1]))[: len(row)]
            place = np.cumsum(fresh) - 1
            length = np.bincount(place, weights=size)[place] if len(row) else size
            keep = length >= np.minimum(LEAST_RUN, batch.column(1).to_numpy()[row])
            offsets = np.append(0, np.cumsum(np.bincount(row[keep], minlength=len(count))))
            kept = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), chunk.filter(pa.array(keep)))
            yield pa.RecordBatch.from_arrays([batch.column(0), kept], ["row", "repeated"])

    return rows.mapInArrow(run, "row bigint, repeated array<struct<start:bigint,size:int>>")


def repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_chunks, repeated) of every row of ``docs``.

    ``repeated`` lists the (start, size) of the row's chunks that an earlier one equals:
    one of a smaller key, or further up in the same text. Adjacent ones must add up to
    LEAST_RUN bytes or be the whole text. NULL counts as empty and has no chunks. Of repeated
    rows one keeps its chunks.
    """
    written = Written(docs.sparkSession, "repeated_chunks")
    rows = written(_chunks(docs, key, text).withColumn("row", F.monotonically_increasing_id()), "chunks")
    chunks = rows.select("row", "key", "n_bytes", F.explode("chunks").alias("c")).select("row", "key", "n_bytes", "c.*")
    place = F.struct(F.col("key").isNull().alias("last"), "key", "row", "start")
    first = chunks.groupBy("digest_a", "digest_b", "size").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Read back, so that the join has a shuffle of its own and a very common chunk can be split.
    first = written(first, "first")
    again = (
        chunks.join(first, ["digest_a", "digest_b", "size"])
        .where("row <> first.row or start <> first.start")
        .groupBy("row", "n_bytes")
        .agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("repeated"))
    )
    return rows.select("row", "key", "n_bytes", F.size("chunks").cast("bigint").alias("n_chunks")).join(_long_runs(again), "row", "left").select(
        F.col("key").alias(key), "n_bytes", "n_chunks", F.coalesce("repeated", F.expr("cast(array() as array<struct<start:bigint,size:int>>)")).alias("repeated")
    )
