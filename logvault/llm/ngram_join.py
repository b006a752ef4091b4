"""Exact similarity join of documents on word n-gram sets, by T-occurrence search.

Two documents link when ``100 * |intersection| >= percent * |union|`` of their sets of
word shingles. The join finds every link between different sets without listing pairs:

1. Equal sets collapse into one class.
2. A linked document shares nearly all its shingles with some other document. Shingles
   with small hashes (a quarter of all) are counted over all classes; a class with more
   unshared ones among them than any link allows is alone. This test is exact.
3. The remaining classes meet through the rarest shingles that every linked pair must
   share (rarest first, so that passages common to many texts come last). Those that meet
   compare the parities of their sets, a few bits per shingle: too many odd ones out rule a
   link out. Classes that still may link form families, so texts that only have a common
   passage don't gather in one that grows with the corpus.
4. In each family an inverted index of the whole sets answers each class's query: the
   lists are divided into long and short ones, a heap merges the short ones, and binary
   search probes the long ones until the required overlap T is reached or out of reach.
   Large families are dealt out as pairs of bounded blocks.
5. Links join classes into components.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.llm import text as T
from logvault.llm.components import Written, components

#: Shingles whose top byte is below this (a quarter of all) are counted in step 2.
SAMPLE_TOP_BYTE = 64
SAMPLED = np.uint64(SAMPLE_TOP_BYTE << 56)
#: A shingle in this many documents or more counts as hot; hot ones sort last, by hash.
HOT = 64
#: State of a posting that only says that its shingle is hot.
VOTE = -1
#: Counted shingles per bucket, and shingles per block of a large family.
BUCKET_SHINGLES = 1_000_000
BLOCK_SHINGLES = 400_000
#: Rows per group of shingles through which classes meet, and classes that are compared all at once.
MEETING_ROWS = 200_000
SHORT_LIST = 16

SETS = "n_shingles bigint, set_a bigint, set_b bigint, n_sampled bigint, parities binary"


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of size n shares at least with any set it links to."""
    return -(-percent * n // 100)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of successive texts, and where each text's begin.

    ASCII letters count as lower case.
    """
    for _, data, offsets in T.passes(texts):
        data = T.LOWER[data]
        starts, ends, rows = T.words(data, offsets, T.PLAIN_WORDS)
        word = T.stretch_hash(T.prefix_hash(data), starts, ends)
        grams = np.append(T.ngrams(word, width), np.zeros(min(width - 1, len(word)), np.uint64))
        fresh = np.zeros(len(grams), dtype=bool)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= width:
                own = grams[a : b - width + 1]
                own.sort()
                fresh[a] = True
                np.not_equal(own[1:], own[:-1], out=fresh[a + 1 : b - width + 1])
            elif b > a:
                grams[a], fresh[a] = T.ngrams(word[a:b], b - a)[0], True
        yield grams[fresh], np.append(0, np.cumsum(fresh))[rows]


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of each text's stretch of values, modulo 2**64."""
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return sums[at[1:]] - sums[at[:-1]]


def parity_words(size: np.ndarray) -> np.ndarray:
    """64-bit words that the parities of a set of this size take: a power of two.

    Sets that link have widths at most one doubling apart.
    """
    return 1 << np.ceil(np.log2(np.maximum(size * 0.75 / 64, 1))).astype(np.int64)


def set_parities(values: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """For each set a row of bits: whether an odd number of its shingles falls on each.

    Two sets differ in at most as many bits as they have unshared shingles.
    """
    size = np.diff(at)
    width = 64 * parity_words(size)
    start = np.append(0, np.cumsum(width))
    place = (values & np.repeat(width - 1, size).astype(np.uint64)).astype(np.int64) + np.repeat(start[:-1], size)
    odd = np.packbits((np.bincount(place, minlength=start[-1]) & 1).astype(bool))
    return [odd[a:b] for a, b in zip((start[:-1] // 8).tolist(), (start[1:] // 8).tolist())]


def _read_sets(docs: DataFrame, key: str, text: str, width: int, percent: int, whole: bool) -> DataFrame:
    """(key, sizes, shingles, node) per row.

    ``node`` is a 64-bit digest of the set, the same for equal sets. ``shingles`` holds all of them, or the
    sampled ones, and more in hash order where a link may need more.
    """
    salt = np.uint64(0x5851F42D4C957F2D)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for values, at in shingle_sets(batch.column(1), width):
                size = np.diff(at)
                sampled = _sums((values < SAMPLED).astype(np.uint64), at).astype(np.int64)
                need = np.minimum(size, size * (100 - percent) // 100 + 1)
                last = at[1:] if whole else at[:-1] + np.maximum(sampled, need)
                cuts = zip(at[:-1].tolist(), last.tolist())
                mixed = T.mix(values ^ salt)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(size)),
                        pa.array(size, pa.int64()),
                        pa.array(_sums(values, at).view(np.int64)),
                        pa.array(_sums(mixed, at).view(np.int64)),
                        pa.array(sampled, pa.int64()),
                        pa.nulls(len(size), pa.binary()) if whole else T.as_binary(set_parities(mixed, at)),
                        T.as_binary([values[a:b] for a, b in cuts]),
                    ],
                    ["key", "n_shingles", "set_a", "set_b", "n_sampled", "parities", "shingles"],
                )
                row += len(size)

    kind = docs.schema[key].dataType.simpleString()
    sets = docs.select(F.col(key).alias("key"), text).mapInArrow(run, f"key {kind}, {SETS}, shingles binary")
    return sets.withColumn("node", F.xxhash64("n_shingles", "set_a", "set_b")).drop("set_a", "set_b")


def _postings(rows: DataFrame, buckets: int) -> DataFrame:
    """Deal (shingle, class) postings out to buckets by shingle, packed into arrays.

    A shingle that one batch already finds hot is settled there: it sends one vote and
    its postings need no count, so no bucket gathers the long list of a common passage.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            sets = [np.frombuffer(x, np.uint64) for x in batch.column(1).take(pa.array(first)).to_pylist()]
            shingle = np.concatenate(sets)
            node = np.repeat(nodes, [len(s) for s in sets])
            order = np.argsort(shingle, kind="stable")
            shingle, node = shingle[order], node[order]
            _, first, count = np.unique(shingle, return_index=True, return_counts=True)
            hot = np.repeat(count >= HOT, count)
            settled = np.where(hot, HOT, 0).astype(np.int32)
            bucket = (T.mix(shingle) % np.uint64(buckets)).astype(np.int32)
            bucket[hot] = (T.mix(node[hot].view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            votes = first[count >= HOT]
            shingle, node = np.concatenate([shingle, shingle[votes]]), np.concatenate([node, node[votes]])
            settled = np.concatenate([settled, np.full(len(votes), VOTE, np.int32)])
            bucket = np.concatenate([bucket, (T.mix(shingle[len(hot) :]) % np.uint64(buckets)).astype(np.int32)])
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket[p[0]] for p in parts], pa.int32()), *(T.as_binary([x[p] for p in parts]) for x in (shingle, node, settled))],
                ["bucket", "shingle", "node", "settled"],
            )

    return rows.select("node", "shingles").mapInArrow(run, "bucket int, shingle binary, node binary, settled binary")


def _shared(bucket: pd.DataFrame) -> pd.DataFrame:
    """Postings of shingles that two classes or more have, with the count up to HOT."""
    shingle, node, settled = (np.frombuffer(b"".join(bucket[c]), t) for c, t in (("shingle", np.uint64), ("node", np.int64), ("settled", np.int32)))
    ask = np.flatnonzero(settled <= 0)
    ask = ask[np.lexsort((node[ask], shingle[ask]))]
    fresh = np.append(True, (shingle[ask][1:] != shingle[ask][:-1]) | (node[ask][1:] != node[ask][:-1]))[: len(ask)]
    group = np.cumsum(np.append(True, shingle[ask][1:] != shingle[ask][:-1])[: len(ask)]) - 1
    total = np.bincount(group, weights=np.where(settled[ask] == VOTE, HOT, fresh)).astype(np.int64)
    count = settled.astype(np.int64)
    count[ask] = np.minimum(total[group], HOT)
    keep = count > 1
    keep[ask] &= settled[ask] == 0
    return pd.DataFrame({"node": node[keep], "shingle": shingle[keep].view(np.int64), "seen": count[keep].astype(np.int32)})


class Index:
    """Inverted lists over a block of sets, searched by T-occurrence."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = [len(s) for s in sets]
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(every, kind="stable")
        keys, starts = np.unique(every[order], return_index=True)
        self.keys, self.ends, self.owner = keys, np.append(starts, len(every)), owner[order].tolist()

    def search(self, query: np.ndarray, percent: int, before: int, skip) -> Iterator[int]:
        """Sets numbered below ``before`` that link to the query, but those that ``skip(i)`` names."""
        at = np.searchsorted(self.keys, query)
        at = at[(at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == query)]
        least = least_overlap(len(query), percent)
        if len(at) < least:
            return
        at = at[np.argsort(self.ends[at + 1] - self.ends[at], kind="stable")]
        owner, lists = self.owner, list(zip(self.ends[at].tolist(), self.ends[at + 1].tolist()))
        # With least - 1 long lists set aside, an answer still stands in a short one.
        long_ = lists[len(lists) - least + 1 :]
        short = [owner[a : bisect_left(owner, before, a, b)] for a, b in lists[: len(lists) - least + 1]]
        for i, hits in groupby(heapq.merge(*short)):
            if skip(i):
                continue
            found, size = sum(1 for _ in hits), self.sizes[i]
            need = -(-percent * (len(query) + size) // (100 + percent))
            left = len(long_)
            for a, b in long_:
                if found >= need or found + left < need:
                    break
                j = bisect_left(owner, i, a, b)
                found += j < b and owner[j] == i
                left -= 1
            if found >= need:
                yield i


def _links(percent: int):
    """Search one block of a family against itself or another; returns a spanning forest."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("node").sort_values(["side", "node"])
        nodes, side = block["node"].tolist(), block["side"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
        cut = int((side == 0).sum())
        if not cut:  # no text of this family fell into the lower block
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        same = cut == len(sets)
        index, parent, out = Index(sets[:cut]), list(range(len(sets))), []

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for q in range(0 if same else cut, len(sets)):
            # A set already joined to the query's component adds nothing to the result.
            for i in index.search(sets[q], percent, q if same else cut, lambda i: root(i) == root(q)):
                parent[root(i)] = root(q)
                out.append((nodes[q], nodes[i]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return run


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key that links reach, the row's own included.
    A NULL or wordless text has no shingles and links with nothing; a text with fewer
    words than ``width`` has one shingle, its whole word sequence. Repeated rows link
    with each other. A component whose keys are all NULL has a NULL id.
    """
    spark = docs.sparkSession
    written = Written(spark, "similar_documents")
    rows = _read_sets(docs, key, text, width, percent, whole=False)
    rows = written(rows, "sets")
    classes = rows.where("n_shingles > 0").groupBy("node", "n_shingles", "n_sampled", "parities").agg(F.min("key").alias("head"))
    classes = written(classes, "classes")
    rows = rows.drop("parities")

    total = rows.agg(F.sum(F.octet_length("shingles") / 8)).first()[0] or 0
    shared = written(
        _postings(rows.where("n_shingles > 0"), int(total // BUCKET_SHINGLES) + 1)
        .groupBy("bucket")
        .applyInPandas(_shared, "node bigint, shingle bigint, seen int"),
        "shared",
    )
    family = components(_meetings(classes, shared, percent, written), written)
    members = written(
        family.select("node", F.col("component").alias("family")).join(classes.drop("parities"), "node"), "members"
    )
    links = written(_search_families(docs, key, text, width, percent, members), "links")
    joined = components(links, written).join(classes, "node")
    head = joined.groupBy("component").agg(F.min("head").alias("component_id"))
    head = joined.join(head, "component").select("node", "component_id")

    named = classes.join(head, "node", "left").select("node", F.coalesce("component_id", "head").alias("component_id"))
    return rows.join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")
    )


class Parities:
    """The sizes and parities of some sets, to tell quickly which pairs can't link."""

    def __init__(self, sizes: np.ndarray, parities: list[bytes], percent: int):
        self.sizes, self.percent, self.words = sizes, percent, parity_words(sizes)
        self.tables = {}
        for words in np.unique(self.words).tolist():
            own, wider = np.flatnonzero(self.words == words), np.flatnonzero(self.words == 2 * words)
            read = lambda at, n: np.frombuffer(b"".join(parities[i] for i in at.tolist()), np.uint64).reshape(-1, n)
            halves = read(wider, 2 * words)
            place = np.zeros(len(sizes), np.int64)
            place[np.append(own, wider)] = np.arange(len(own) + len(wider))
            self.tables[words] = place, np.concatenate([read(own, words), halves[:, :words] ^ halves[:, words:]])

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the sets numbered a[i] and b[i] may link; False is certain."""
        low, high = np.minimum(self.sizes[a], self.sizes[b]), np.maximum(self.sizes[a], self.sizes[b])
        spare = low + high - 2 * -(-self.percent * (low + high) // (100 + self.percent))
        out = 100 * low >= self.percent * high
        words = np.minimum(self.words[a], self.words[b])
        for n in np.unique(words[out]).tolist():
            place, table = self.tables[n]
            ask = np.flatnonzero(out & (words == n))
            step = max(1, (1 << 19) // n)
            for i in (ask[k : k + step] for k in range(0, len(ask), step)):
                out[i] = np.bitwise_count(table[place[a[i]]] ^ table[place[b[i]]]).sum(axis=1, dtype=np.int64) <= spare[i]
        return out


def _possible_links(percent: int):
    """Pairs of classes of one shingle that may link, or for long lists enough of them to connect all such pairs."""

    def long_list(own: np.ndarray, sets: Parities) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        own = own[np.argsort(sets.sizes[own], kind="stable")]
        ends = np.searchsorted(sets.sizes[own], sets.sizes[own] * 100 // percent, side="right")
        group = np.arange(len(own))
        for i, end in enumerate(ends.tolist()):
            rest = i + 1 + np.flatnonzero(group[i + 1 : end] != group[i])
            if len(rest):
                rest = rest[sets.may_link(np.full(len(rest), own[i]), own[rest])]
            if len(rest):
                joined, first = np.unique(group[rest], return_index=True)
                yield np.full(len(first), own[i]), own[rest[first]]
                group[np.isin(group, joined)] = group[i]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shingle", "node"])
        nodes, first, own = np.unique(rows["node"].to_numpy(), return_index=True, return_inverse=True)
        sets = Parities(rows["n_shingles"].to_numpy()[first], rows["parities"].iloc[first].tolist(), percent)
        _, start, count = np.unique(rows["shingle"].to_numpy(), return_index=True, return_counts=True)
        end = np.repeat(start + count, count)
        at, pairs = np.flatnonzero(np.repeat(count <= SHORT_LIST, count)), []
        for away in range(1, SHORT_LIST):
            at = at[at + away < end[at]]
            pairs.append(own[at] * len(nodes) + own[at + away])
        a, b = np.divmod(np.unique(np.concatenate(pairs)), len(nodes))
        keep = sets.may_link(a, b)
        found = [(a[keep], b[keep])]
        for i in np.flatnonzero(count > SHORT_LIST).tolist():
            found.extend(long_list(own[start[i] : start[i] + count[i]], sets))
        a, b = (nodes[np.concatenate(x)] for x in zip(*found))
        return pd.DataFrame({"a": a, "b": b})

    return run


def _meetings(classes: DataFrame, shared: DataFrame, percent: int, written: Written) -> DataFrame:
    """Links (a, b) between classes that share a shingle which a linked pair would share, and may link.

    Shingles have one order for all documents: sampled ones first, rarest first. A set of
    n shingles shares one of its first ``n - T + 1`` with every set it links to.
    """
    sampled = F.shiftrightunsigned("shingle", 56) < SAMPLE_TOP_BYTE
    order = F.struct((~sampled).alias("late"), F.when(sampled, F.col("seen")).otherwise(0).alias("seen"), "shingle")
    spare = f"(n_shingles * {100 - percent} div 100)"
    per_class = (
        shared.groupBy("node")
        .agg(F.sort_array(F.collect_set(order)).alias("own"))
        .join(classes, "node")
        .withColumn("alone", F.expr("n_sampled - size(filter(own, x -> not x.late))"))
        .where(f"alone <= {spare}")
    )
    first = per_class.select("node", F.expr(f"slice(own.shingle, 1, int({spare} + 1 - alone))").alias("first"), "n_shingles", "parities")
    first = written(first, "first")
    groups = int((first.agg(F.sum(F.size("first"))).first()[0] or 0) // MEETING_ROWS) + 1
    met = first.select(F.explode("first").alias("shingle"), "node", "n_shingles", "parities")
    met = met.groupBy(F.expr(f"pmod(xxhash64(shingle), {groups})").alias("_group"))
    return met.applyInPandas(_possible_links(percent), "a bigint, b bigint")


def _search_families(docs: DataFrame, key: str, text: str, width: int, percent: int, members: DataFrame) -> DataFrame:
    """Links (a, b) that connect the linked members of each family."""
    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("family_shingles"))
    batches = int((sizes.agg(F.sum("family_shingles")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    members = members.join(sizes, "family").withColumn("blocks", F.expr(f"int(family_shingles div {BLOCK_SHINGLES}) + 1"))
    # Heads grow with the corpus, so they are joined by a shuffle at every size.
    heads = members.select(F.col("head").alias("_head")).distinct().hint("merge")
    texts = docs.select(key, text).join(heads, F.col(key).eqNullSafe(F.col("_head")), "left_semi")
    sets = _read_sets(texts, key, text, width, percent, whole=True)
    # Small families share a group; a large one is cut into blocks that meet in pairs.
    dealt = (
        sets.select("key", "node", "shingles").join(members, "node")
        .where(F.col("key").eqNullSafe(F.col("head")))
        .withColumn("own", F.expr("int(pmod(xxhash64(node), blocks))"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            F.when(F.col("blocks") > 1, F.col("family")).otherwise(F.expr(f"-1 - pmod(xxhash64(family), {batches})")).alias("family"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side"),
            "node",
            "shingles",
        )
    )
    return dealt.groupBy("family", "low", "high").applyInPandas(_links(percent), "a bigint, b bigint")
