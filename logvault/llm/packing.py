"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only lengths matter to packing, and they are bounded by the sequence length. So the
corpus is reduced to the number of pieces of each length, and the whole packing is planned
on that small table: a bin is filled greedily, longest fitting piece first; then its
smallest piece gives way to two unpacked ones if they fill the gap more tightly. A plan is
repeated as often as its pieces last. Each piece then finds its place from its rank among
the pieces of its length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logvault.llm.components import Written
from logvault.llm.worker import per_worker

#: Words whose tokens one worker remembers; it then starts anew.
REMEMBERED = 700_000
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
#: In lower-case Latin-1 text without apostrophes, letters and other signs never merge.
LATIN = re.compile(f"[{_LETTERS}]+|[^ \n\r\t{_LETTERS}]+")
ANY = re.compile("[^ \n\r\t]+")


class WordTokens(dict):
    """Token ids of each word, as little-endian unsigned 32-bit bytes.

    For vocabularies that ignore case and white space and never merge across it.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        pattern = ANY
        if "'" not in text and "<|" not in text:
            try:
                text.encode("latin-1")
                text, pattern = text.lower(), LATIN
            except UnicodeEncodeError:
                pass
        return b"".join(map(self.__getitem__, pattern.findall(text)))


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int, key: str, text: str, with_ids: bool) -> DataFrame:
    """Pieces of at most ``length`` tokens of each text; token 0 ends each text.

    ``slice`` and ``rank`` number the pieces of one length within the task that made them.
    """
    vocabulary = crc32(tokenizer_json.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = per_worker(f"words_{vocabulary}", lambda: WordTokens(tokenizer_json)), np.zeros(length + 1, dtype=np.int64).tolist()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows, found = [], []
            for row, value in enumerate(batch.column(1)):
                ids = words.text(value.as_py() or "") + bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    n = len(own) // 4
                    rows.append(row)
                    found.append((piece, at // 4, n, crc32(own), seen[n], own if with_ids else None))
                    seen[n] += 1
            columns = list(zip(*found)) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(columns[0], pa.int32()),
                    *(pa.array(c, pa.int64()) for c in columns[1:5]),
                    pa.array([part] * len(rows), pa.int32()),
                    pa.array(columns[5], pa.binary()),
                ],
                [key, "piece", "start", "length", "ids_crc32", "rank", "slice", "ids"],
            )

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, rank bigint, slice int, ids binary"
    )
    return pieces if with_ids else pieces.drop("ids")


def plan_bins(counts: np.ndarray, length: int) -> list[tuple[list[int], int]]:
    """Bins as (piece lengths, repetitions) that use up ``counts[n]`` pieces of each length n."""
    left, bins = counts.astype(np.int64).copy(), []
    sizes = np.arange(length + 1)
    while left.any():
        usable = np.maximum.accumulate(np.where(left > 0, sizes, 0))
        filled, gap = [int(usable[length])], length - int(usable[length])
        left[filled[0]] -= 1

        def fitting(room: int) -> int:
            return int(np.flatnonzero(left[: room + 1])[-1]) if left[: room + 1].any() else 0

        while gap and (n := fitting(gap)):
            filled.append(n)
            left[n] -= 1
            gap -= n
        if gap and len(filled) > 1:
            smallest = filled[-1]
            room = gap + smallest
            usable = np.maximum.accumulate(np.where(left[: room + 1] > 0, sizes[: room + 1], 0))
            one = np.flatnonzero(left[: room + 1])
            two = usable[room - one]
            fits = (two > 0) & ((two != one) | (left[one] > 1))
            if fits.any() and (best := int(np.where(fits, one + two, 0).argmax())) >= 0 and one[best] + two[best] > smallest:
                left[smallest] += 1
                filled[-1:] = [int(one[best]), int(two[best])]
                left[filled[-2:]] -= 1
                if filled[-1] == filled[-2]:
                    left[filled[-1]] -= 1
        used = np.bincount(filled, minlength=length + 1)
        more = int((left[used > 0] // used[used > 0]).min())
        left -= more * used
        bins.append((filled, more + 1))
    return bins


def _places(bins: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset) sorted by length and rank."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for filled, times in bins:
        offset = 0
        for n in filled:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Place of every piece of every text: (key, piece, start, length, ids_crc32, sequence_id, offset).

    Texts longer than ``length`` tokens are cut into full pieces and a rest; others stay
    whole. A NULL text counts as empty and is one token long. Repeated rows are packed
    each. ``with_ids`` adds the piece's token ids as 32-bit little-endian bytes.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    written = Written(docs.sparkSession, "pack_documents")
    pieces = written(token_pieces(docs, tokenizer_json, length, key, text, with_ids), "pieces")

    sizes = written(pieces.groupBy("length", "slice").agg(F.count("*").alias("n")), "sizes")
    counts = np.zeros(length + 1, dtype=np.int64)
    for n, total in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[n] = total
    places = _places(plan_bins(counts, length))
    starts = places[:, 0] << 44 | places[:, 1]

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(sizes.select("length", "slice", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["length", "slice"])
    columns = [key, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    ranked = ranked.select(*columns, (F.col("rank") + F.col("earlier")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(starts, n << 44 | rank, side="right") - 1
            found = [pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")
