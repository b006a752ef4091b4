"""Removal of long strings that a corpus repeats, by prefix-free parsing.

A rolling hash over the text sets triggers: among the ``WIDTH - ANCHOR + 1`` short strings
inside any WIDTH-byte window, the one of smallest hash is the window's trigger, wherever
the window stands. Windows in a row with one trigger form a phrase. So each window lies in
exactly one phrase, equal windows have equal triggers, and no phrase is a prefix of another.

The corpus becomes a parse (its sequence of phrases) and a dictionary (distinct phrases):

1. A phrase that the parse holds twice is repeated as a whole.
2. Distinct phrases with one trigger may still share windows. The dictionary's suffixes,
   taken at their first WIDTH bytes, are brought into order; neighbours that are equal are
   repeated windows. Only such phrases go through this step.
3. Repeated windows are laid back on the texts, and the bytes they cover go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvault.llm import text as T
from logvault.llm.components import Written
from logvault.llm.text_ids import TEXT_ID, with_text_id

#: Bytes of the short strings that serve as triggers.
ANCHOR = 64


@dataclass
class Phrases:
    """Phrases of one pass: windows start[i] .. stop[i] - 1, the trigger's hash, the content's hash."""

    start: np.ndarray
    stop: np.ndarray
    trigger: np.ndarray
    digest: np.ndarray
    row: np.ndarray


def parse(data: np.ndarray, offsets: np.ndarray, width: int, sums: np.ndarray) -> Phrases:
    """Cut the rows of one pass into phrases; rows shorter than ``width`` have none."""
    none = np.zeros(0, dtype=np.int64)
    windows = len(data) - width + 1
    if windows <= 0:
        return Phrases(none, none, none.view(np.uint64), none.view(np.uint64), none)
    at = np.arange(len(data) - ANCHOR + 1)
    short = T.stretch_hash(sums, at, at + ANCHOR)
    # The smaller hash wins; of equal ones, the later.
    least = (short & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    span, reach = width - ANCHOR + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    trigger = np.int64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)[:windows]
    whole = at[:windows] + width <= np.repeat(offsets[1:], size)[:windows]
    fresh = np.ones(windows + 1, dtype=bool)
    fresh[1:-1] = (trigger[1:] != trigger[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(fresh)
    start, stop = edges[:-1], edges[1:]
    keep = whole[start]
    start, stop = start[keep], stop[keep]
    mark = trigger[start]
    digest = T.stretch_hash(sums, start, stop + width - 1) + T.mix(((mark - start) << 32 | (stop - start)).astype(np.uint64))
    return Phrases(start, stop, short[mark], digest, row[start])


#: Phrases or windows per bucket when they are counted over the corpus.
BUCKET_ITEMS = 1_000_000
#: Windows that one task asks about at a time.
ASKED_WINDOWS = 500_000
#: What is known of a phrase: it stands twice; its windows must be compared.
WHOLE, COMPARE = 1, 2
#: States of a counted item besides its count of 0 to 2: compare it; nothing left to ask.
MULTI, SETTLED = 4, 8
ITEM = "bucket int, trigger binary, digest binary, state binary, text_a binary, text_b binary, place binary"


def _deal(items: dict[str, np.ndarray], route: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket, with its items packed into arrays."""
    bucket = (T.mix(route) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    packed = [T.as_binary([column[p] for p in parts]) for column in items.values()]
    return pa.RecordBatch.from_arrays([pa.array([bucket[p[0]] for p in parts], pa.int32()), *packed], ["bucket", *items])


def _take(items: dict[str, np.ndarray], at: np.ndarray, **changed) -> dict[str, np.ndarray]:
    return {k: np.full(len(at), changed[k], v.dtype) if k in changed else v[at] for k, v in items.items()}


def _ask(trigger, digest, text_a, text_b, place, buckets: int) -> pa.RecordBatch:
    """Ask the whole corpus about the items of one batch.

    What the batch itself shows is settled here, so a common item or trigger sends each
    bucket a few votes instead of all its places.
    """
    items = {"trigger": trigger, "digest": digest, "state": np.zeros(len(place), np.int8), "text_a": text_a, "text_b": text_b, "place": place}
    _, first, count = np.unique(digest, return_index=True, return_counts=True)
    again = np.ones(len(place), dtype=bool)
    again[first] = False
    items["state"][again] = SETTLED
    items["state"][first] = np.minimum(count, 2)

    by_trigger = first[np.argsort(trigger[first], kind="stable")]
    _, begins, place_of, distinct = np.unique(trigger[by_trigger], return_index=True, return_inverse=True, return_counts=True)
    multi = by_trigger[distinct[place_of] > 1]
    items["state"][multi] |= MULTI
    some = begins[distinct > 1]
    votes = by_trigger[np.concatenate([some, some + 1])]

    route = trigger.copy()
    route[multi] = digest[multi]
    route[again] = place[again].view(np.uint64) + text_a[again].view(np.uint64)
    vote = _take(items, votes, state=0, place=-1)
    items = {k: np.concatenate([v, vote[k]]) for k, v in items.items()}
    return _deal(items, np.concatenate([route, vote["trigger"]]), buckets)


def _answer(bucket: pd.DataFrame) -> pd.DataFrame:
    """What is known of each item, as place * 4 + knowledge, dealt out again by text."""
    kinds = {"trigger": np.uint64, "digest": np.uint64, "state": np.int8, "text_a": np.int64, "text_b": np.int32, "place": np.int64}
    trigger, digest, state, text_a, text_b, place = (np.frombuffer(b"".join(bucket[c]), t) for c, t in kinds.items())
    known = np.where(state & SETTLED, WHOLE, 0).astype(np.int64)
    ask = np.flatnonzero(~(state & SETTLED).astype(bool))
    ask = ask[np.argsort(place[ask] < 0, kind="stable")]  # votes last, so that a real place stands first
    _, first, at = np.unique(digest[ask], return_index=True, return_inverse=True)
    twice = np.bincount(at, weights=state[ask] & 3) > 1
    _, own, distinct = np.unique(trigger[ask][first], return_inverse=True, return_counts=True)
    compare = (distinct[own] > 1)[at] | ((state[ask] & MULTI) > 0)
    leads = np.zeros(len(ask), dtype=bool)
    leads[first] = True
    known[ask] = np.where(twice[at], WHOLE, 0) | np.where(compare & (leads | ~twice[at]), COMPARE, 0)

    keep = (known > 0) & (place >= 0)
    answer = {"text_a": text_a[keep], "text_b": text_b[keep], "marks": place[keep] << 2 | known[keep]}
    parts = int(bucket["buckets"].iloc[0])
    part = (T.mix(answer["text_a"].view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return pd.DataFrame({"part": np.arange(parts), **{k: [v[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for k, v in answer.items()}})


def _gather(part: pd.DataFrame) -> pd.DataFrame:
    """One row per text with all its marks."""
    a, b, marks = (np.frombuffer(b"".join(part[c]), t) for c, t in (("text_a", np.int64), ("text_b", np.int32), ("marks", np.int64)))
    order = np.lexsort((marks, b, a))
    a, b, marks = a[order], b[order], marks[order]
    cuts = np.append(np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)]), len(a))
    return pd.DataFrame({"_text_a": a[cuts[:-1]], "_text_b": b[cuts[:-1]], "marks": [marks[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]})


def _known(asked: DataFrame, buckets: int) -> DataFrame:
    """(text id, marks): all answers on each text that has any."""
    answers = asked.withColumn("buckets", F.lit(buckets)).groupBy("bucket").applyInPandas(_answer, "part int, text_a binary, text_b binary, marks binary")
    return answers.groupBy("part").applyInPandas(_gather, "_text_a bigint, _text_b int, marks binary")


def _marks(value) -> np.ndarray:
    return np.frombuffer(value.as_py() or b"", np.int64)


def _parse_phrases(docs: DataFrame, text: str, width: int, buckets: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_a, text_b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found = []
            for first, data, offsets in T.passes(batch.column(2)):
                p = parse(data, offsets, width, T.prefix_hash(data))
                place = np.arange(len(p.row)) - np.searchsorted(p.row, p.row)
                found.append((p.trigger, p.digest, p.row + first, place))
            if found and sum(len(f[0]) for f in found):
                trigger, digest, row, place = (np.concatenate(c) for c in zip(*found))
                yield _ask(trigger, digest, text_a[row], text_b[row], place, buckets)

    return with_text_id(docs, text).select(*TEXT_ID, text).mapInArrow(run, ITEM)


def _compare_windows(shared: DataFrame, width: int, buckets: int) -> DataFrame:
    """Ask about each window of the phrases that share a trigger with another phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_a, text_b, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            found, held = [], 0

            def ask() -> pa.RecordBatch:
                digest, row, place = (np.concatenate(c) for c in zip(*found))
                return _ask(digest, digest, text_a[row], text_b[row], place, buckets)

            for first, data, offsets in T.passes(batch.column(2)):
                sums = T.prefix_hash(data)
                p = parse(data, offsets, width, sums)
                begins = np.searchsorted(p.row, np.arange(len(offsets)))
                for row in range(len(offsets) - 1):
                    known = _marks(marks[first + row])
                    at = np.unique(known[(known & COMPARE) > 0] >> 2) + begins[row]
                    size = p.stop[at] - p.start[at]
                    if len(at):
                        window = np.repeat(p.start[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
                        found.append((T.stretch_hash(sums, window, window + width), np.full(len(window), first + row), window - offsets[row]))
                        held += len(window)
                if held > ASKED_WINDOWS:
                    yield ask()
                    found, held = [], 0
            if found:
                yield ask()

    return shared.mapInArrow(run, ITEM)


def covered(data: np.ndarray, phrases: Phrases, begin: int, whole: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """(start, stop) of each run of bytes that the repeated windows of one text cover."""
    step = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(step, phrases.start[whole] - begin, 1)
    np.add.at(step, phrases.stop[whole] - begin + width - 1, -1)
    np.add.at(step, windows, 1)
    np.add.at(step, windows + width, -1)
    inside = np.concatenate([[False], np.cumsum(step[:-1]) > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def whole_characters(data: np.ndarray, spans: np.ndarray) -> str:
    """The text without its spans; characters that a span cuts through stay."""
    head = np.append((data & 0xC0) != 0x80, True)
    kept, last = [], 0
    for a, b in spans.tolist():
        while not head[a]:
            a += 1
        while not head[b]:
            b -= 1
        if a < b:
            kept.append(data[last:a].tobytes())
            last = b
    return b"".join([*kept, data[last:].tobytes()]).decode()


def _cut_texts(shared: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, data, offsets in T.passes(batch.column(2)):
                p = parse(data, offsets, width, T.prefix_hash(data))
                begins = np.searchsorted(p.row, np.arange(len(offsets)))
                for row in range(len(offsets) - 1):
                    own = data[offsets[row] : offsets[row + 1]]
                    known, windows = _marks(batch.column(3)[first + row]), _marks(batch.column(5)[first + row])
                    whole = np.unique(known[(known & WHOLE) > 0] >> 2) + begins[row]
                    if batch.column(4)[first + row].as_py():
                        spans = np.array([[0, len(own)]])
                    else:
                        spans = covered(own, p, offsets[row], whole, np.unique(windows[(windows & WHOLE) > 0] >> 2), width)
                    edges = [0, *spans.ravel().tolist(), len(own)]
                    kept = b"".join(own[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
                    out.append((spans.tolist(), sha256(kept).hexdigest(), whole_characters(own, spans)))
            spans, digests, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                [*TEXT_ID, "spans", "kept_sha256", "kept"],
            )

    return shared.mapInArrow(run, "_text_a bigint, _text_b int, spans array<array<bigint>>, kept_sha256 string, kept string")


def repeated_texts(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(text id, spans, kept_sha256, kept) of each distinct text that holds repeated strings."""
    written = Written(docs.sparkSession, "repeated_texts")
    docs = docs.select(key, text)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    phrases = int(total // (width - ANCHOR) * 2 // BUCKET_ITEMS) + 1
    known = written(_known(_parse_phrases(docs, text, width, phrases), phrases), "phrases")

    # One row stands for all copies of a text. Its windows are asked about once, so that they
    # stand twice must be known from the copies.
    rows = with_text_id(docs.where(F.octet_length(text) >= width), text)
    one = rows.groupBy(*TEXT_ID).agg(F.min(key).alias("_one"), (F.count("*") > 1).alias("copied")).join(known, TEXT_ID)
    one = one.select("_one", F.col("_text_a").alias("_a"), F.col("_text_b").alias("_b"), "marks", "copied")
    match = F.col(key).eqNullSafe(F.col("_one")) & (F.col("_text_a") == F.col("_a")) & (F.col("_text_b") == F.col("_b"))
    shared = written(rows.join(one, match).select(*TEXT_ID, F.col(text).alias("text"), "marks", "copied"), "shared")

    open_phrases = shared.select(F.sum(F.expr("octet_length(marks) div 8"))).first()[0] or 0
    windows = int(open_phrases * (width - ANCHOR) // 2 // BUCKET_ITEMS) + 1
    repeated = written(_known(_compare_windows(shared, width, windows), windows), "windows")
    found = _cut_texts(shared.join(repeated.withColumnRenamed("marks", "windows"), TEXT_ID, "left"), width)
    return written(found.where("size(spans) > 0").dropDuplicates(TEXT_ID), "spans")


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 200) -> DataFrame:
    """(key, text id, n_bytes, spans, kept_sha256) of every row of ``docs``.

    ``spans`` are the (start, stop) byte runs covered by ``width``-byte strings that start
    elsewhere too, in the same text or another; strings never go past a text's end. The
    digest is that of the remaining bytes. NULL counts as empty, shorter texts have no
    spans, and of repeated rows all bytes are repeated once they are long enough.
    """
    found = repeated_texts(docs, key, text, width)
    body = F.coalesce(F.col(text), F.lit(""))
    plain = with_text_id(docs, text).select(key, *TEXT_ID, F.octet_length(body).cast("bigint").alias("n_bytes"), F.sha2(body.cast("binary"), 256).alias("_sha"))
    return plain.join(found, TEXT_ID, "left").select(
        key, *TEXT_ID, "n_bytes", F.coalesce("spans", F.expr("cast(array() as array<array<bigint>>)")).alias("spans"), F.coalesce("kept_sha256", "_sha").alias("kept_sha256")
    )


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 200) -> DataFrame:
    """``docs`` with the repeated strings cut out of its texts, every other column as it was.

    Characters that a string's end cuts through stay whole. NULL texts stay NULL.
    """
    found = repeated_texts(docs, key, text, width).select(*TEXT_ID, F.col("kept").alias("_kept"))
    cut = with_text_id(docs, text).join(found, TEXT_ID, "left").withColumn(text, F.coalesce("_kept", text))
    return cut.select(docs.columns)
