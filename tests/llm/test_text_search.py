"""Fingerprints, token alignment and lexical search against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import sys
from collections import Counter

import pyarrow as pa
import pytest

from logvault.llm import lexical_search, token_alignment
from logvault.llm.fingerprints import fingerprints, likeness
from logvault.llm.lexical_search import best_matches
from logvault.llm.token_alignment import align_tokens, byte_characters, score_links

#: Extra columns bear names that the operators use themselves.
DOCS = "doc_id bigint, text string, score string, links int"
TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def rows():
    """Repeated rows, NULLs, an empty, a blank and a long text, and characters that tokenizers treat apart."""
    rng = random.Random(3)
    words = "Amber birch Cedar x1 dune-ember fjord's été naïve 中文字 🙂 a\tb  c\n <s> <|endoftext|>".split(" ")
    texts = [None, "", " \n", "one", "▁ ½  x", "Amber amber AMBER", "Amber amber AMBER", "".join(rng.choice("ab \n") for _ in range(3000))]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 150))) for _ in range(40)]
    texts += [" ".join(rng.choice(words) for _ in range(8000))]
    return [(i, t, "s", 1) for i, t in enumerate(texts)] + [(5, texts[5], "s", 1), (None, "birch fjord", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _aligned(text):
    """(a ids, b ids, groups, links) by the libraries' own tokens and every pair of them."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(TOKENIZERS[0]), SentencePieceProcessor(model_file=TOKENIZERS[1])
    first.encode_special_tokens = True
    if not text:
        return [], [], [], []
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    byte = byte_characters()
    own = [bytes(map(byte.__getitem__, t)) for t in a.tokens]
    other = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
    if not b"".join(own) == b"".join(other) == (" " + text).encode():
        return [], [], [], []
    spans = []
    for ids, tokens in ((a.ids, own), (b, other)):
        at = 0
        spans.append([])
        for i, t in zip(ids, tokens):
            spans[-1].append((i, at, at := at + len(t)))
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    return a.ids, b, groups, links


@pytest.mark.parametrize("pairs", [1 << 20, 20])
def test_token_alignment(docs, rows, monkeypatch, pairs):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 100)
    rows = [r for r in rows if len(r[1] or "") < 5000]
    docs = docs.sparkSession.createDataFrame(rows, DOCS)
    told = {t: _aligned(t) for _, t, *_ in rows}
    count = Counter(link for _, t, *_ in rows for link in told[t][3])
    most: dict = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    want = Counter()
    for key, text, *_ in rows:
        a, b, groups, links = told[text]
        want[key, len(a), len(b), len(groups), ";".join(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links)] += 1
    aligned = align_tokens(docs, *TOKENIZERS)
    assert Counter(map(tuple, score_links(aligned, broadcast_pairs=pairs).collect())) == want
    assert score_links(align_tokens(docs.limit(0), *TOKENIZERS)).count() == 0


def test_workers_forget_aligned_stretches_after_a_task(spark, docs):
    """Python workers outlive their tasks, and what they keep adds to the memory of later ones."""

    def held(batches):
        kept = vars(sys.modules.get("logvault_worker_objects", object))
        n = sum(len(found) for name, found in kept.items() if name.startswith("aligned_"))
        yield from (pa.RecordBatch.from_pydict({"n": pa.array([n] * batch.num_rows, pa.int64())}) for batch in batches)

    assert align_tokens(docs, *TOKENIZERS).agg({"n_a": "sum"}).first()[0] > 0
    assert {r.n for r in spark.range(0, 16, 1, 16).mapInArrow(held, "n bigint").collect()} == {0}


def test_links_reach_workers_in_small_batches(spark, monkeypatch):
    """Many documents' links at once would fill an executor's memory outside the heap."""
    aligned = spark.range(0, 1000, 1, 1).selectExpr("id doc_id", "transform(sequence(1, 2000), i -> i % 7L) links")
    kind, before = type(aligned), spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    plain = kind.mapInArrow

    def watched(df, run, schema):
        def checked(batches):
            for batch in batches:
                assert batch.nbytes < 6 << 20, f"{batch.nbytes} bytes at once"
                yield from run(iter([batch]))

        return plain(df, checked, schema)

    monkeypatch.setattr(kind, "mapInArrow", watched)
    assert score_links(aligned).agg({"n_links": "sum"}).first()[0] == 2_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


@pytest.mark.parametrize("bounds", [(1 << 20, 1 << 20, 1 << 20), (3, 50, 20)])
def test_lexical_search(docs, rows, monkeypatch, bounds):
    for name, bound in zip(("AUTOMATON_TERMS", "HELD_SCORES", "PIECE_BYTES"), bounds):
        monkeypatch.setattr(lexical_search, name, bound)
    items = [(1, "Birch, été x1"), (2, "amber"), (2, "FJORD"), (3, None), (4, "absent"), (None, "中文字 dune")]
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [(key, Counter(terms(text))) for key, text, *_ in rows]
    n_texts, length, held = sum(1 for _, c in texts if c), sum(sum(c.values()) for _, c in texts), Counter(t for _, c in texts for t in c)
    want = []
    for item in (1, 2, 4, None):
        own = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for key, c in texts:
            m = 10 + 90 * sum(c.values()) * n_texts // length
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            scores += [(-score, key is None, key)] if score else []
        want += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:7], 1)]
    found = best_matches(docs, docs.sparkSession.createDataFrame(items, "item_id int, text string"), top=7)
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert best_matches(docs.limit(0), docs.sparkSession.createDataFrame(items, "item_id int, text string")).count() == 0
    assert best_matches(docs, docs.sparkSession.createDataFrame([], "item_id int, text string")).count() == 0


def test_fingerprints(spark, docs, rows):
    found = [(r.doc_id, r.fingerprint) for r in fingerprints(docs, ["doc_id"]).collect()]
    by_key = dict(found)
    assert len(found) == len({r[:2] for r in rows})
    assert by_key[0] == by_key[1] == by_key[2] == "" and by_key[5] == by_key[6] != by_key[3]
    assert fingerprints(docs.limit(0), ["doc_id"]).count() == 0

    # The mean over many pairs comes close to the generalised Jaccard similarity of word counts.
    rng = random.Random(8)
    pairs = [[Counter({f"{i} {w}": rng.choice((0, 1, 1, 2, 5)) for w in range(60)}) for _ in "ab"] for i in range(150)]
    text = lambda c: " ".join(w.replace(" ", "_") for w in c.elements())
    made = spark.createDataFrame([(i, side, text(c)) for i, pair in enumerate(pairs) for side, c in zip("ab", pair)], "pair int, side string, text string")
    sides = fingerprints(made, ["pair", "side"]).groupBy("pair").pivot("side", ["a", "b"]).agg({"fingerprint": "max"})
    near = {r.pair: r.near for r in sides.select("pair", likeness("a", "b").alias("near")).collect()}
    true = [sum((a & b).values()) / sum((a | b).values()) for a, b in pairs]
    errors = [near[i] - t for i, t in enumerate(true)]
    assert abs(sum(errors)) / len(errors) < 0.03 and math.sqrt(sum(e * e for e in errors) / len(errors)) < 0.1
