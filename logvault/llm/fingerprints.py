"""Fingerprints of texts whose agreement estimates how alike two texts are.

A text is a set of words weighted by how often it holds each. Every position of a fingerprint
is one consistent weighted sample: each word draws gamma-distributed values from hashes of
itself, so equal words draw alike in all texts, and the word whose draw is the smallest for
its weight is the sample. Two texts agree at a position with a probability equal to their
generalised Jaccard similarity: the smaller weights over the larger weights, summed over words.

Everything is built from SQL functions. Words are counted inside their row, and only the
minima of a text are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvault.llm.text_ids import TEXT_ID, with_text_id

#: A fingerprint has BLOCKS * POSITIONS positions; each word is a row per block while it draws.
BLOCKS, POSITIONS = 5, 8
#: Hexadecimal digits of one position.
DIGITS = 4


def _gamma(bits: str) -> str:
    """A number from the gamma distribution of shape 2: less the logarithm of two uniform ones, of 24 bits each."""
    uniform = [f"((shiftrightunsigned({bits}, {shift}) & 16777215) + 0.5D)" for shift in (0, 24)]
    return f"({48 * math.log(2)}D - ln({uniform[0]} * {uniform[1]}))"


def _weighted_words(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """(keep, w, n): the hash of each distinct word and how often the row holds it; NULLs if it has none."""
    hashes = F.transform(F.split(F.col(text), r"[\x20\x09-\x0D]+"), lambda word: F.when(word != "", F.xxhash64(word)))
    sorted_hashes = docs.select(*keep, F.sort_array(F.array_compact(hashes)).alias("h"))
    starts = "filter(transform(h, (w, i) -> if(i = 0 or w != h[i - 1], i, null)), i -> i is not null)"
    runs = sorted_hashes.select(*keep, "h", F.expr(starts).alias("at"))
    return runs.select(*keep, F.expr("inline_outer(transform(at, (p, i) -> struct(h[p] as w, coalesce(get(at, i + 1), size(h)) - p as n)))"))


def fingerprints(docs: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """(key, fingerprint): one row for each distinct key and text.

    ``key`` may name several columns. Words stand between white space and count as written.
    Equal texts have equal fingerprints; a text without words, empty or NULL has an empty one.
    Columns other than key and text are left out.
    """
    names = [f"_key_{i}" for i in range(len(key))]
    rows = with_text_id(docs.select(*(F.col(k).alias(n) for k, n in zip(key, names)), F.coalesce(text, F.lit("")).alias("_text")), "_text")
    row = [*names, *TEXT_ID]
    words = _weighted_words(rows, "_text", row)

    # The weight n lies between neighbours of a grid of steps r that a random b shifts; texts
    # whose weights lie in one cell agree on the cell, t.
    places = range(POSITIONS)
    each = lambda sql, name: [F.expr(sql.format(k=k)).alias(f"{name}{k}") for k in places]
    drawn = words.select(*row, "w", F.expr("ln(n)").alias("s"), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    drawn = drawn.select(*row, "block", "s", *each("xxhash64(w, block, {k}, 1)", "g"), *each("xxhash64(w, block, {k}, 2)", "h"))
    drawn = drawn.select("*", *each(_gamma("g{k}"), "r"), *each("(shiftrightunsigned(g{k}, 48) + 0.5D) / 65536D", "b"))
    drawn = drawn.select("*", *each("floor(s / r{k} + b{k})", "t"))
    # The word of the smallest draw is the sample. One number holds the draw's logarithm, which
    # is between -100 and 28, above 16 bits that name the word and its cell.
    draw = f"ln({_gamma('h{k}')}) - r{{k}} * (t{{k}} - b{{k}} + 1)"
    name = "(shiftrightunsigned(h{k}, 48) + t{k}) & 65535"
    least = drawn.groupBy(*row, "block").agg(*each(f"min(shiftleft(cast(({draw} + 100) * {1 << 38}D as bigint), 16) | ({name}))", "m"))

    digits = F.concat(*(F.lpad(F.hex(F.col(f"m{k}").bitwiseAND(65535)), DIGITS, "0") for k in places))
    blocks = least.select(*row, "block", digits.alias("digits")).groupBy(*row).agg(*(F.max(F.when(F.col("block") == i, F.col("digits"))).alias(f"d{i}") for i in range(BLOCKS)))
    found = F.coalesce(F.concat(*(f"d{i}" for i in range(BLOCKS))), F.lit(""))
    return blocks.select(*(F.col(n).alias(k) for n, k in zip(names, key)), found.alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of positions at which the fingerprints in columns ``a`` and ``b`` agree, from 0 to 1.

    It estimates how alike the texts are. Texts without words are alike.
    """
    places = range(1, BLOCKS * POSITIONS * DIGITS, DIGITS)
    agree = " + ".join(f"int(substring({a}, {at}, {DIGITS}) = substring({b}, {at}, {DIGITS}))" for at in places)
    return F.expr(f"case when {a} = {b} then 1D else ({agree}) / {float(len(places))}D end")
