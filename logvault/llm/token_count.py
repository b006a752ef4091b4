"""Token counts of whole texts under a byte-pair vocabulary, without making tokens.

Counting follows byte-pair merging itself: the symbols of a stretch of text form a linked
list, a heap yields the adjacent pair of lowest rank, and each merge removes one symbol.
The count is the number of first symbols less the merges. No merge crosses the start of a
space or a line, so stretches are counted once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the vocabulary writes for a space.
SPACE = "▁"
#: Counted stretches that one worker remembers; it then starts anew.
REMEMBERED = 1_500_000
#: A blank run with the letters after it, a blank run before a line's end, or line ends.
STRETCH = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")


def load_ranks(model_path: str) -> dict[str, float]:
    """Rank of each piece of a sentencepiece byte-pair model; lower ranks merge first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    usable = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in usable}
    if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in ranks):
        raise ValueError(f"pieces of {model_path} go on past a space or a line")
    return ranks


def count_tokens(stretch: str, ranks: dict[str, float]) -> int:
    """Tokens of one stretch; a character that is no piece counts its UTF-8 bytes."""
    symbols: list[str | None] = list(stretch)
    n = len(symbols)
    count = sum(1 if c in ranks else len(c.encode()) for c in symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[p], i, p) for i in range(n - 1) if (p := stretch[i : i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if symbols[i] is None or j == n or symbols[i] + symbols[j] != pair:
            continue
        count -= 1
        symbols[i], symbols[j] = pair, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (p := pair + symbols[k]) in ranks:
                heappush(heap, (ranks[p], i, p))
        if (h := before[i]) >= 0 and (p := symbols[h] + pair) in ranks:
            heappush(heap, (ranks[p], h, p))
    return count


class Counter(dict):
    """Token count of each stretch met so far."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, stretch: str) -> int:
        count = count_tokens(stretch, self.ranks)
        if len(stretch) <= 64:
            self[stretch] = count
        return count

    def text(self, text: str) -> int:
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, STRETCH.findall(SPACE + text.replace(" ", SPACE))))


def token_counts(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", limit: int = 4096) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for every row; a NULL or empty text has none.

    The model file is read once by the caller's process and travels with the plan.
    """
    ranks = load_ranks(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks)
        for batch in batches:
            counts = pa.array([counter.text(x.as_py() or "") for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts], [key, "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = docs.select(key, text, size).mapInArrow(run, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
