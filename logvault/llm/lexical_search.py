"""Ranked lexical search of a whole corpus for many items at once, without an index.

All items' terms form one Aho-Corasick automaton, which every task gets. Each term stands in
it between blanks, and so do the words of a text, so only whole terms match. One scan of the
texts counts them for the corpus-wide statistics; a second scan counts each text's own terms,
turns them into scores and keeps the best texts of each item.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from logvault.llm import text as T

#: A term is a run of letters, digits and characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TERM_BYTES = T.byte_table(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))
#: Brings A-Z to lower case and every byte outside terms to a blank.
PLAIN = np.where(TERM_BYTES, T.LOWER, 32).astype(np.uint8)
#: Terms of items, repeats between items included, that one automaton holds at most.
AUTOMATON_TERMS = 1 << 20
#: Scores that are held at once before they are added up.
HELD_SCORES = 1 << 20
#: Bytes of a text that are searched at once.
PIECE_BYTES = 1 << 20


def terms_of(text: str | None) -> set[str]:
    return {t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")}


class TermCounter:
    """Counts given terms in texts. Tasks get it by broadcast."""

    def __init__(self, terms: list[str]):
        from ahocorasick import Automaton

        self.automaton = Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term.encode().decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def count(self, plain: bytes) -> Counter:
        """Occurrences of each term, by its number, in bytes that PLAIN has mapped."""
        found: Counter = Counter()
        at = 0
        while at < len(plain):
            end = plain.find(b" ", at + PIECE_BYTES)
            end = len(plain) if end < 0 else end
            found.update(map(itemgetter(1), self.automaton.iter(f" {plain[at:end].decode('latin-1')} ")))
            at = end
        return found

    def texts(self, texts: pa.Array) -> Iterator[tuple[int, Counter]]:
        """(terms with repeats, occurrences of the searched ones) of each text."""
        for _, data, offsets in T.passes(texts):
            _, _, first = T.words(data, offsets, TERM_BYTES)
            plain = PLAIN[data].tobytes()
            for n, start, end in zip(np.diff(first).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                yield n, self.count(plain[start:end])


class BestTexts:
    """Adds up the scores of a batch of texts and keeps the best of each item.

    Term ``t`` belongs to the items ``holders[first[t]:first[t + 1]]``. Of equal scores the
    earlier row wins.
    """

    def __init__(self, holders: np.ndarray, first: np.ndarray, n_texts: int, top: int):
        self.holders, self.first, self.n_texts, self.top = holders, first, n_texts, top
        self.best = np.zeros((0, 3), dtype=np.int64)  # (item, score, row), best first
        self.rows, self.terms, self.scores, self.size = [], [], [], 0

    def add(self, row: int, scores: dict[int, int]) -> None:
        """Take the score of each term that a text holds."""
        self.rows += [row] * len(scores)
        self.terms += scores.keys()
        self.scores += scores.values()
        self.size += len(scores)
        if self.size > HELD_SCORES:
            self.add_up()

    def add_up(self) -> np.ndarray:
        rows, terms, scores = (np.array(x, dtype=np.int64) for x in (self.rows, self.terms, self.scores))
        self.rows, self.terms, self.scores, self.size = [], [], [], 0
        held = self.first[terms + 1] - self.first[terms]
        # All scores of a text stay in one part, and a part is small.
        parts = np.searchsorted(np.cumsum(held), np.arange(HELD_SCORES, held.sum(), HELD_SCORES))
        parts = np.unique(np.append(np.searchsorted(rows, rows[parts]), [0, len(rows)]))
        for a, b in zip(parts[:-1], parts[1:]):
            n = held[a:b]
            place = np.arange(n.sum()) + np.repeat(self.first[terms[a:b]] - np.cumsum(n) + n, n)
            cell, where = np.unique(self.holders[place] * self.n_texts + np.repeat(rows[a:b], n), return_inverse=True)
            total = np.zeros(len(cell), dtype=np.int64)
            np.add.at(total, where, np.repeat(scores[a:b], n))
            found = np.stack([cell // self.n_texts, total, cell % self.n_texts], axis=1)
            found = np.concatenate([self.best, found[total > 0]])
            found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
            self.best = found[np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0]) < self.top]
        return self.best


def _item_groups(items: DataFrame, key: str, text: str) -> Iterator[dict]:
    """{item: its terms}; a group has at most AUTOMATON_TERMS unless it is a single item."""
    group: dict = {}
    held = 0
    # Rows pass by one at a time, those of one item next to each other.
    for item, words in items.select(key, text).orderBy(key).toLocalIterator():
        terms = terms_of(words)
        if held + len(terms) > AUTOMATON_TERMS and group and item not in group:
            yield group
            group, held = {}, 0
        if terms:
            group[item] = group.get(item, set()) | terms
            held += len(terms)
    if group:
        yield group


def _search(docs: DataFrame, group: dict, top: int, saturation: int, by_length: int, item: StructField, key: str, text: str) -> DataFrame:
    """(item, key, score): the best texts of each batch for the items of one group."""
    names = pa.array(list(group), to_arrow_type(item.dataType))
    terms = sorted(set().union(*group.values()))
    number = {t: i for i, t in enumerate(terms)}
    pairs = np.array(sorted((number[t], i) for i, held in enumerate(group.values()) for t in held), dtype=np.int64)
    holders, first = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
    counter = docs.sparkSession.sparkContext.broadcast(TermCounter(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, length = Counter(), 0, 0
        for batch in batches:
            for n, found in counter.value.texts(batch.column(0)):
                texts, length = texts + (n > 0), length + n
                held.update(found.keys())
        rows = {-2: texts, -1: length, **held}
        yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.int64())], ["term", "n"])

    totals = docs.select(text).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    totals = dict(map(tuple, totals.collect()))  # a row per term of the group
    texts, length = totals.get(-2, 0), totals.get(-1, 0)
    weight = [floor(1000 * log((2 * texts + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(terms))]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))  # smaller keys win ties
            best = BestTexts(holders, first, batch.num_rows, top)
            for row, (n, found) in enumerate(counter.value.texts(batch.column(1))):
                damping = saturation * (100 - by_length + by_length * n * texts // max(length, 1))
                best.add(row, {t: weight[t] * (1_000_000_000 * tf // (1000 * tf + damping)) for t, tf in found.items()})
            own = best.add_up()
            columns = [names.take(pa.array(own[:, 0])), batch.column(0).take(pa.array(own[:, 2])), pa.array(own[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, [item.name, key, "score"])

    kinds = StructType([item, docs.schema[key], StructField("score", LongType())])
    return docs.select(key, text).mapInArrow(rank, kinds)


def best_matches(
    docs: DataFrame, items: DataFrame, top: int = 10, saturation: int = 8, by_length: int = 90,
    item_key: str = "item_id", item_text: str = "text", key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(item_key, rank, key, score): the ``top`` texts of ``docs`` for each item, best first.

    A term weighs the more the fewer texts hold it. Its repeats in a text count ever less, at
    a pace set by ``saturation`` (tenths), and ``by_length`` percent of that pace follow the
    text's length against the mean. Scores are whole numbers; of equal ones the smaller key
    comes first, a NULL key last.

    Texts without a common term score nothing and are left out, so an item without terms, or
    an empty table, gives no rows. Rows that share an item key are one item with the terms of
    all. Repeated texts are ranked each. Columns other than key and text are ignored.
    """
    item = StructField(item_key, items.schema[item_key].dataType)
    found = [_search(docs, group, top, saturation, by_length, item, key, text) for group in _item_groups(items, item_key, item_text)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], StructType([item, docs.schema[key], StructField("score", LongType())]))]
    best = reduce(DataFrame.union, found)
    # Two steps, so that no task gets the candidates of all others for one item.
    for part in ([F.pmod(F.xxhash64(key), F.lit(64))], []):
        order = Window.partitionBy(item_key, *part).orderBy(F.desc("score"), F.asc_nulls_last(key))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select(item_key, "rank", key, "score")
