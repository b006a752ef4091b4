"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over terms that labelled texts show to matter. The examples with
the largest cosine vote, each with its cosine as weight, and are returned as evidence. The
search is exact: an inverted index keeps the largest weight of each term in each block of
examples, so blocks that can't reach the best few are left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled examples in the index, at most; chosen by hash of their key.
EXAMPLES = 6_000
#: Terms of the vectors, at most.
TERMS = 1024
#: Examples that vote, and the weight of the share of toxic examples in the vote.
NEIGHBOURS, PRIOR_WEIGHT = 15, 0.5
BLOCK = 64
LETTER = r"[^\W\d_]"
WORD = re.compile(f"{LETTER}+")
IS_LETTER = re.compile(LETTER).match


def term_counts(text: str) -> Counter[str]:
    """Words of a text in lower case, and the beginnings of longer ones, with counts."""
    counts: Counter[str] = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        counts[word] += n
        if len(word) > 4:
            counts[word[:4] + "*"] += n
        if len(word) > 5:
            counts[word[:5] + "*"] += n
    return counts


class TermFinder:
    """Counts given terms as ``term_counts`` does, in one walk over the text."""

    def __init__(self, terms: set[str]):
        from ahocorasick import Automaton

        self.terms, self.automaton = terms, Automaton()
        for stem in {t.rstrip("*") for t in terms}:
            self.automaton.add_word(stem, stem)
        self.automaton.make_automaton()

    def __call__(self, text: str) -> dict[str, int]:
        counts: dict[str, int] = {}
        if self.terms:
            text = text.lower()
            for end, stem in self.automaton.iter(text):
                begin = end - len(stem)
                if begin < 0 or not IS_LETTER(text[begin]):
                    term = stem + "*" if IS_LETTER(text[end + 1 : end + 2]) else stem
                    if term in self.terms:
                        counts[term] = counts.get(term, 0) + 1
        return counts


class BlockMaxIndex:
    """Inverted index of unit vectors with the largest weight per term and block."""

    def __init__(self, vectors: list[dict[str, float]]):
        self.blocks = len(vectors) // BLOCK + 1
        lists: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists[term].append((i, weight))
        self.lists = {}
        for term, entries in lists.items():
            ids, weights = np.array([i for i, _ in entries]), np.array([w for _, w in entries])
            most = np.zeros(self.blocks)
            np.maximum.at(most, ids // BLOCK, weights)
            self.lists[term] = ids, weights, most, np.searchsorted(ids, np.arange(self.blocks + 1) * BLOCK)

    def nearest(self, vector: dict[str, float], k: int) -> list[tuple[float, int]]:
        """The k examples of largest cosine above 0; of equal ones, those numbered lower."""
        own = [(w, *self.lists[t]) for t, w in vector.items() if t in self.lists]
        if not own:
            return []
        bound = sum(w * most for w, _, _, most, _ in own)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable").tolist():
            # Rounding may lift a sum a little above its bound.
            if bound[block] <= 0 or len(best) == k and bound[block] < -best[-1][0] - 1e-9:
                break
            score = np.zeros(BLOCK)
            for w, ids, weights, _, cuts in own:
                a, b = cuts[block], cuts[block + 1]
                score[ids[a:b] - block * BLOCK] += w * weights[a:b]
            hits = np.flatnonzero(score)
            best = sorted([*best, *((-round(float(score[i]), 9), block * BLOCK + int(i)) for i in hits)])[:k]
        return [(-score, i) for score, i in best]


class Scorer:
    """Scores texts from labelled examples given as (key, toxic, term counts)."""

    def __init__(self, examples: list[tuple[object, int, dict[str, int]]]):
        n = len(examples)
        texts = Counter(t for _, _, counts in examples for t in counts)
        self.idf = {t: np.log((1 + n) / (1 + c)) + 1 for t, c in texts.items()}
        told = [e for e in examples if e[2]]
        silent = [toxic for _, toxic, counts in examples if not counts]
        self.prior = (sum(e[1] for e in examples) + 1) / (n + 2)
        #: Score of texts without any term: the share of toxic ones among such examples.
        self.silent = (sum(silent) + self.prior) / (len(silent) + 1)
        self.keys, self.toxic = [e[0] for e in told], [e[1] for e in told]
        self.index = BlockMaxIndex([self.vector(e[2]) for e in told])

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        weights = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items() if t in self.idf}
        norm = sum(w * w for w in weights.values()) ** 0.5
        return {t: float(w / norm) for t, w in weights.items()}

    def score(self, counts: dict[str, int]) -> tuple[float, list]:
        vector = self.vector(counts)
        near = self.index.nearest(vector, NEIGHBOURS) if vector else []
        if not near:
            return self.silent, []
        total = sum(s for s, _ in near)
        votes = sum(s * self.toxic[i] for s, i in near)
        return (votes + PRIOR_WEIGHT * self.prior) / (total + PRIOR_WEIGHT), [self.keys[i] for _, i in near]


def telling_terms(texts: DataFrame, text: str) -> list[str]:
    """Terms whose presence makes a labelled text likelier to be toxic, the surest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for term in term_counts(value.as_py() or ""):
                    seen[term][toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), *(pa.array([c[k] for c in seen.values()], pa.int64()) for k in (0, 1))], ["term", "clean", "toxic"]
        )

    sums = texts.select(text, "toxic").mapInArrow(run, "term string, clean bigint, toxic bigint").groupBy("term")
    sums = sums.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sums = sums.persist()
    n = sums.count()
    base = texts.agg(F.avg("toxic")).first()[0] or 0.0
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Among n terms, a fair one does not reach this evidence by chance.
    evidence = F.col("toxic") * F.log(share / max(base, 1e-9))
    sure = sums.where("toxic > 0").where(share > 0.8).where(evidence > float(np.log(max(n, 1))))
    found = [r.term for r in sure.orderBy(evidence.desc(), "term").limit(TERMS).collect()]
    sums.unpersist()
    return found


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.7) -> DataFrame:
    """(key, score, predicted, evidence) of every row of ``docs``.

    ``labels`` (key, toxic) names the labelled rows; at most EXAMPLES of them are used.
    Scores run from 0 to 1 and depend on the text alone. NULL, empty and wordless texts get
    the score of labelled texts without telling terms; without labels all score 0.5.
    ``evidence`` holds the keys of the examples that voted, nearest first.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("_key"), "_key").limit(EXAMPLES)
    )
    labelled = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("_key"))
    terms = set(telling_terms(labelled, text))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = TermFinder(terms)
        for batch in batches:
            own = [list(find(v.as_py() or "").items()) for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(own, pa.map_(pa.string(), pa.int64()))], ["key", "toxic", "terms"])

    kind = docs.schema[key].dataType.simpleString()
    examples = labelled.select(key, text, "toxic").mapInArrow(read, f"key {kind}, toxic int, terms map<string,bigint>")
    # Rows that bear one key are taken once, so at most EXAMPLES rows arrive here.
    examples = examples.groupBy("key").agg(F.min_by(F.struct("toxic", "terms"), F.size("terms")).alias("e")).select("key", "e.*").orderBy("key").collect()
    scorer = Scorer([(r.key, r.toxic, dict(r.terms)) for r in examples])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = TermFinder(terms)
        for batch in batches:
            scores, evidence = [], []
            for value in batch.column(1):
                score, near = scorer.score(find(value.as_py() or ""))
                scores.append(score)
                evidence.append(near)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(batch.schema.field(0).type))], [key, "score", "evidence"]
            )

    scored = docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, score double, evidence array<{kind}>")
    return scored.select(key, "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
