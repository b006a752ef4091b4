"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers' tokens are stretches of the text's bytes. Where a token of each ends at the
same byte, the text has a shared cut. Bisection looks up each end of one side among those of
the other, for many words at once. What lies between two cuts is a group: the smallest run of
tokens on either side that spell the same bytes. Tokens of a group whose bytes overlap are linked.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm.components import Written
from logvault.llm.worker import per_worker

#: Splits text before byte-level merging; the vocabularies of this kind share it.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space before a visible character: both tokenizers start a token there, whatever
#: surrounds it, so the stretches between such spaces are aligned one by one.
STRETCH = re.compile(r"(?<=[^ ]) (?=\S)")
#: Aligned stretches that one worker remembers; it then keeps those that it has just met again.
REMEMBERED = 100_000
#: Stretches that are aligned at once.
ALIGNED_AT_ONCE = 1 << 14
#: Rows that a task works on at once: links take several times the text's room.
ROWS_AT_ONCE = 256
#: While links are scored: bytes that go to a worker at once, and rows that are read at once.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.parquet.columnarReaderBatchSize": "256"}
#: Linked pairs of ids whose counts every task holds; the rarer ones are joined.
BROADCAST_PAIRS = 1 << 22


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Byte-level pair merging by the vocabulary of a tokenizers JSON file, without special tokens."""

    def __init__(self, tokenizer_json: str):
        from tiktoken import Encoding

        told = json.loads(tokenizer_json)
        if told["pre_tokenizer"]["type"] != "ByteLevel" or told["normalizer"]:
            raise ValueError("not a plain byte-level vocabulary")
        special = {t["content"] for t in told["added_tokens"]}
        byte = byte_characters()
        vocabulary = {bytes(map(byte.__getitem__, t)): i for t, i in told["model"]["vocab"].items() if t not in special}
        self.encode = Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=vocabulary, special_tokens={}).encode_ordinary
        self.sizes = {i: len(t) for t, i in vocabulary.items()}


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self.encode = lambda texts: pieces.encode(texts, num_threads=1)
        told = {i: pieces.id_to_piece(i) for i in range(pieces.get_piece_size())}
        self.bytes = {i: bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in told.items()}
        self.sizes = {i: len(b) for i, b in self.bytes.items()}


class Aligner(dict):
    """(tokens of each side, groups, groups as text, links as bytes) of each stretch met so far.

    A stretch whose tokens spell other bytes than it has is None.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        super().__init__()
        self.first, self.second = ByteTokenizer(tokenizer_json), PieceTokenizer(model)
        self.sizes = [np.zeros(max(side.sizes) + 1, np.int64) for side in (self.first, self.second)]
        for sizes, side in zip(self.sizes, (self.first, self.second)):
            sizes[list(side.sizes)] = list(side.sizes.values())
        # Each id as it stands within a group, at its end, and for the second side at a stretch's end.
        self.told = np.array([f"{i}{end}" for sizes, ends in zip(self.sizes, (",|", ",;\n")) for i in range(len(sizes)) for end in ends], dtype=object)

    def add(self, stretches: list[str]) -> None:
        known, ids_b = [], []
        for stretch, ids in zip(stretches, self.second.encode(stretches)):
            # The first side's tokens always spell the text's bytes.
            if b"".join(map(self.second.bytes.__getitem__, ids)) != (" " + stretch).encode():
                self[stretch] = None
                continue
            known.append(stretch)
            ids_b.append(ids)
        if known:
            self.update(zip(known, self.align(self.first_ids(known), ids_b)))

    def first_ids(self, stretches: list[str]) -> list[int]:
        """The first side's ids of all stretches, one after the other.

        Stretches that the spaces between them keep apart are one text to the tokenizer.
        """
        ids, joined = [], []
        for stretch in stretches:
            if stretch[0].isspace() or stretch[-1] == " ":
                ids += self.first.encode("".join(joined)) + self.first.encode(" " + stretch)
                joined = []
            else:
                joined += " ", stretch
        return ids + self.first.encode("".join(joined))

    def align(self, ids_a: list[int], ids_b: list[list[int]]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """What is kept of each stretch, given the ids of all on the first side and of each on the second."""
        a, b = np.array(ids_a, np.int64), np.fromiter(chain.from_iterable(ids_b), np.int64)
        n_b = np.fromiter(map(len, ids_b), np.int64, len(ids_b))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        last_b = np.cumsum(n_b) - 1
        last_a = np.searchsorted(end_a, end_b[last_b])
        n_a = np.diff(last_a, prepend=-1)

        at = np.searchsorted(end_b, end_a)
        cut_a, cut_b = end_b[at] == end_a, np.zeros(len(b), np.int64)
        cut_b[at[cut_a]] = 1
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        n_groups = np.diff(group_a[last_a] + 1, prepend=0)
        cut_b[last_b] = 2
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        told = self.told[np.concatenate([2 * a + cut_a, 2 * len(self.sizes[0]) + 3 * b + cut_b])[order]]

        # Two tokens overlap in the bytes before each end of either side.
        ends = np.union1d(end_a, end_b)
        links = (a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]).tobytes()
        to = 8 * np.searchsorted(ends, end_a[last_a], side="right")
        cuts = zip([0, *to[:-1].tolist()], to.tolist())
        return zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), "".join(told.tolist()).split("\n"), (links[i:j] for i, j in cuts))

    def texts(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """The same for whole texts; nothing for one of which a stretch is None."""
        split = [STRETCH.split(text) if text else [] for text in texts]
        met = dict.fromkeys(chain.from_iterable(split))
        if len(self) > REMEMBERED:
            again = {s: self[s] for s in met if s in self}
            self.clear()
            self.update(again)
        new = [s for s in met if s not in self]
        for i in range(0, len(new), ALIGNED_AT_ONCE):
            self.add(new[i : i + ALIGNED_AT_ONCE])
        out = []
        for stretches in split:
            found = list(map(self.__getitem__, stretches))
            if not found or None in found:
                out.append((0, 0, 0, "", b""))
                continue
            n_a, n_b, n_groups, groups, links = zip(*found)
            out.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)))
        for stretch in new:
            if len(stretch) > 64:
                del self[stretch]
        return out


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, groups, links) of every row.

    ``groups`` lists the ids in order, as ``a1,a2|b1;a3|b2,b3``; ``links`` holds
    ``a << 32 | b`` for each pair of overlapping tokens. Texts that are NULL or empty, or
    whose tokens spell other bytes (a normalized character, say), have no tokens: zeros and
    nothing. Repeated rows are aligned each, and other columns are left out. Both files are
    read by the caller's process and travel with the plan.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()
    name = f"aligned_{crc32(tokenizer_json.encode())}_{crc32(model)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = per_worker(name, lambda: Aligner(tokenizer_json, model))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                found = aligner.texts([t or "" for t in rows.column(1).to_pylist()])
                counts = [pa.array([f[k] for f in found], pa.int64()) for k in range(3)]
                ends = np.append(0, np.cumsum([len(f[4]) // 8 for f in found]))
                links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(f[4] for f in found), dtype=np.int64)))
                columns = [rows.column(0), *counts, pa.array([f[3] for f in found], pa.string()), links]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_a", "n_b", "n_groups", "groups", "links"])
        aligner.clear()  # the worker lives on, and later tasks need its room

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile are read and sent to workers in small batches.

    A row's links take several times its text's room, and Spark holds a batch of them more than once.
    """
    before = {name: spark.conf.get(name) for name in SMALL_BATCHES}
    try:
        for name, value in SMALL_BATCHES.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, count, best): how many links hold each pair, and whether no pair of its second id has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
    counts = Written(aligned.sparkSession, "link_counts")(counts, "counts")
    second = F.col("link").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))  # a row per id of the vocabulary
    return counts.join(F.broadcast(most), second == F.col("second")).select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of its links.

    A link's count is how many links of the whole table hold its pair of ids. ``n_best``
    counts links of which no other first id is linked more often to the second, and
    ``count_sum`` adds up the counts. Pairs common enough to be among ``broadcast_pairs``
    travel to every task; links of rarer ones are shuffled to their counts.
    """
    written = Written(aligned.sparkSession, "score_links")
    with small_batches(aligned.sparkSession):
        counts = written(link_counts(aligned), "pairs")
    size = F.length(F.bin("count"))
    held, least = 0, 1
    for bits, n in sorted(counts.groupBy(size).count().collect(), reverse=True):  # 64 rows at most
        held += n
        if held > broadcast_pairs:
            least = 1 << bits
            break
    common = counts.where(F.col("count") >= least).toArrow().sort_by("link")
    link, count, best = (common.column(c).to_numpy() for c in ("link", "count", "best"))
    known = aligned.sparkSession.sparkContext.broadcast((np.append(link, np.iinfo(np.int64).max), np.append(count, 0), np.append(best, False)))
    kept = [f for f in aligned.schema.fields if f.name != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = known.value
        for rows in (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
            links = rows.column(rows.num_columns - 1)
            own, ends = links.flatten().to_numpy(), np.append(0, np.cumsum(links.value_lengths().to_numpy()))
            at = np.searchsorted(link, own)
            found = link[at] == own
            total = lambda x: pa.array(np.diff(np.append(0, np.cumsum(x))[ends]))
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~found))[ends], pa.int32()), pa.array(own[~found]))
            scores = [pa.array(np.diff(ends)), total(found & best[at]), total(np.where(found, count[at], 0)), rare]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *scores], [*(f.name for f in kept), "n_links", "n_best", "count_sum", "_rare"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    scored = aligned.select(*(f"`{f.name}`" for f in kept), "links").mapInArrow(run, f"{kinds}, n_links bigint, n_best bigint, count_sum bigint, _rare array<bigint>")
    with small_batches(aligned.sparkSession):
        scored = written(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    if least == 1:
        return scored.drop("_rare", "_row")
    rare = scored.select("_row", F.explode("_rare").alias("link")).join(counts.where(F.col("count") < least), "link")
    rare = rare.groupBy("_row").agg(F.sum("count").alias("_count"), F.count_if("best").alias("_best"))
    more = lambda c, d: (F.col(c) + F.coalesce(F.col(d), F.lit(0))).alias(c)
    return scored.join(rare, "_row", "left").select(*(f"`{f.name}`" for f in kept), "n_links", more("n_best", "_best"), more("count_sum", "_count"))
