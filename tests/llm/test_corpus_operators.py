"""Each corpus operator against a plain version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from base64 import b32encode
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from logvault.llm import ngram_join, repeats
from logvault.llm.chunk_dedup import repeated_chunks
from logvault.llm.decontamination import contaminated_words
from logvault.llm.ngram_join import similar_documents
from logvault.llm.packing import pack_documents, plan_bins
from logvault.llm.quality import quality_verdicts
from logvault.llm.repeats import repeated_spans, without_repeats
from logvault.llm.sharding import rebalance, shard_by_bytes, slot_map
from logvault.llm.token_count import token_counts
from logvault.llm.toxicity import toxicity_scores
from logvault.llm.warc import archive_records, read_records

DOCS = "doc_id bigint, text string, node string, _rank int"


def _words(rng, n):
    return " ".join(rng.choice("amber birch cedar dune ember fjord grove heath inlet é über\n".split(" ")) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, repeated rows, NULLs, an empty, a blank and a long text."""
    rng = random.Random(5)
    base = _words(rng, 150)
    near = base.split(" ")
    near[70] = "changed"
    texts = [base, base, " ".join(near), base + " more", None, "", " \n\t", "one two", "one two", _words(rng, 6000)]
    texts += [_words(rng, rng.randrange(1, 200)) for _ in range(30)] + ["start " + base[:450] + " end", "ab " * 300]
    return [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, base, "x", 1), (None, "no id here", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_similar_documents(docs, rows, empty):
    sets = []
    for key, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append((key, {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((k for (k, _), h in zip(sets, group) if h == g and k is not None), default=None) for g in group}
    want = Counter((k, len(s), least[g]) for (k, s), g in zip(sets, group))
    assert Counter(map(tuple, similar_documents(docs, width=4, percent=85).collect())) == want
    assert similar_documents(empty).count() == 0


def test_few_long_texts_leave_blocks_empty(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 100)
    text = _words(random.Random(2), 2000)
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "else")], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == {1: 1, 2: 1, 3: 3}


def test_repeated_spans(docs, rows, empty):
    data = [(k, (t or "").encode()) for k, t, *_ in rows]
    seen = Counter(x[i : i + 200] for _, x in data for i in range(len(x) - 199))
    want = Counter()
    for key, x in data:
        hit = np.zeros(len(x), bool)
        for i in range(len(x) - 199):
            if seen[x[i : i + 200]] > 1:
                hit[i : i + 200] = True
        want[key, int(hit.sum()), hashlib.sha256(bytes(b for b, h in zip(x, hit) if not h)).hexdigest()] += 1
    got = repeated_spans(docs).collect()
    assert Counter((r.doc_id, sum(b - a for a, b in r.spans), r.kept_sha256) for r in got) == want
    cut = without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert without_repeats(empty).count() == 0


def test_contaminated_words(spark, docs, rows, empty):
    items = [(1, " ".join(rows[0][1].split()[20:50])), (2, "one, TWO"), (3, None), (4, "never seen words")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.n_words): (len(r.hits), sorted(r.items)) for r in contaminated_words(docs, table).collect()}
    of = {k: v for (k, _), v in found.items()}
    assert of[0] == of[1] == (30, [1]) and of[7] == (2, [2]) and of[4] == of[5] == (0, [])
    assert contaminated_words(docs, table.limit(0)).where("size(hits) > 0").count() == 0
    assert contaminated_words(empty, table).count() == 0


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    got = pack_documents(docs, _tokenizer("word_bpe_49k.json"), length=512).collect()
    texts = Counter()
    by_row = {}
    for r in got:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_row.setdefault((r.doc_id, r.piece), r.ids)
    for key, text, *_ in {r[0]: r for r in rows}.values():
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        joined = b"".join(by_row[key, p] for p in range(-(-len(ids) // 512)))
        texts[joined == np.array(ids, "<u4").tobytes()] += 1
    assert set(texts) == {True}
    bins = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 512 and len(bins) <= sum(bins.values()) / 512 * 1.1 + 1
    assert pack_documents(empty, _tokenizer("word_bpe_49k.json")).count() == 0


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert plan_bins(counts, 10)[0] == ([6, 2, 2], 1)


def test_token_counts(docs, rows, empty):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))
    want = Counter((k, len((t or "").encode()), len(model.encode(t or ""))) for k, t, *_ in rows)
    assert Counter(tuple(r)[:3] for r in token_counts(docs, _tokenizer("piece_bpe_32k.model")).collect()) == want
    assert token_counts(empty, _tokenizer("piece_bpe_32k.model")).count() == 0


def test_sharding(docs, rows, empty):
    got = shard_by_bytes(docs, shards=3).collect()
    assert Counter(r.size for r in got) == Counter(len((t or "").encode()) + 1 for _, t, *_ in rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_by_bytes(empty).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = {s: 10 + s % 7 for s in range(400)}
    old = slot_map(sizes, 4, slots=400)
    new = rebalance(old, sizes, 5)
    load = Counter()
    for slot, shard in new:
        load[shard] += sizes[slot]
    assert max(load.values()) - min(load.values()) <= 16 and sum(a != b for a, b in zip(old, new)) <= 400 / 5 + 10


def test_quality(spark, docs, rows, empty):
    labels = spark.createDataFrame([(0, 1), (10, 1)], "doc_id bigint, quality int")
    got = quality_verdicts(docs, labels, into="q").select("doc_id", "q.*").collect()
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t, *_ in rows}
    for r in got:
        assert (r.n_words, r.word_chars) == (len(words[r.doc_id]), sum(map(len, words[r.doc_id])))
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    assert quality_verdicts(empty, labels).count() == 0


def test_quality_with_many_distinct_ngrams(spark):
    rng = random.Random(6)
    made = lambda stem, n, vocabulary: " ".join(f"{stem}{rng.randrange(vocabulary)}" for _ in range(n))
    texts = [made("fine", 500, 3000) for _ in range(1200)] + [made("poor", 200, 3000) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1000)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality_verdicts(docs, labels, into="q").where("q.kept").collect()}
    assert kept == set(range(1200))


def test_toxicity_on_held_out_rows(spark, empty):
    rng = random.Random(1)
    made = [(i, _words(rng, 60) + (" grumblefoo snarkbar" if i % 4 == 0 else ""), "", 0) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    got = toxicity_scores(spark.createDataFrame([*made, (None, None, None, None)], DOCS), labels).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in got if r.doc_id is not None) and len(got) == 401
    assert toxicity_scores(empty, labels).count() == 0


def test_warc_round_trip(spark):
    pages = [(1, "u v", "é" * 5000), (2, "u", "same"), (3, None, "same"), (4, "u", None), (5, "u", ""), (6, "u", "x"), (6, "u", "x")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = read_records(archive_records(table, chunk_bytes=700)).collect()
    sizes = {int(r.record_id.split(":")[2]): (r.payload_bytes, r.payload_digest) for r in got}
    assert sizes == {k: (len((h or "").encode()), b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for k, _, h in pages}
    assert Counter((int(r.record_id.split(":")[2]), r.record_type) for r in got) == Counter(
        {(1, "response"): 1, (2, "response"): 1, (3, "revisit"): 1, (4, "response"): 1, (5, "revisit"): 1, (6, "response"): 1, (6, "revisit"): 1}
    )


def test_texts_that_share_passages_but_do_not_link_form_no_family(spark, monkeypatch):
    """Each text shares either half with a neighbour, so that all are connected by what they share."""
    families, search = [], ngram_join._search_families

    def seen(*args):
        families.extend(r["count"] for r in args[-1].groupBy("family").count().collect())
        return search(*args)

    monkeypatch.setattr(ngram_join, "_search_families", seen)
    parts = [_words(random.Random(k), 150) for k in range(41)]
    rows = [(k, f"{a} {b}") for k, (a, b) in enumerate(zip(parts, parts[1:]))] + [(99, f"{parts[7]} {parts[8]} more")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == {k: 7 if k == 99 else k for k, _ in rows}
    assert families == [2]


@pytest.mark.parametrize("short_list", [2, 1000])
def test_possible_links_connect_all_linked_sets_of_a_shingle(monkeypatch, short_list):
    monkeypatch.setattr(ngram_join, "SHORT_LIST", short_list)
    rng = np.random.default_rng(4)
    sets = []
    for size in (1, 20, 47, 48, 90, 400):  # 64 bits hold the parities of up to 85 shingles
        for _ in range(4):
            base = rng.integers(0, 2**63, size, dtype=np.uint64)
            sets += [np.unique(np.append(base[rng.random(size) > 0.08], np.uint64(5))) for _ in range(5)]
    at = np.append(0, np.cumsum([len(s) for s in sets]))
    parities = [p.tobytes() for p in ngram_join.set_parities(np.concatenate(sets), at)]
    rows = pd.DataFrame({"shingle": 5, "node": np.arange(len(sets)) * 10, "n_shingles": np.diff(at), "parities": parities})
    found = ngram_join._possible_links(80)(rows)

    def components(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[b] if g == group[a] else g for g in group]
        return group

    linked = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y))]
    group = components(zip(found["a"] // 10, found["b"] // 10))
    assert len(linked) > 50 and all(group[a] == group[b] for a, b in linked)
    assert len(set(group[-20:])) == 4  # sets of other texts stay apart


def test_copies_of_a_text_are_repeated_beside_a_near_copy(spark, monkeypatch):
    """The copies are read apart, and only one of them together with the near copy."""
    monkeypatch.setattr(repeats, "BUCKET_ITEMS", 3)
    text = _words(random.Random(1), 100)
    rows = [(1, text), (2, "#" + text[1:]), (3, text), (4, "else")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id bigint, text string")
    size = len(text.encode())
    assert {r.doc_id: r.spans for r in repeated_spans(docs).collect()} == {1: [[0, size]], 2: [[1, size]], 3: [[0, size]], 4: []}


def test_repeated_chunks(docs, rows, empty):
    got = {}
    for r in repeated_chunks(docs).collect():
        got.setdefault(r.doc_id, []).append((r.n_bytes, sum(c.size for c in r.repeated)))
    assert got[1] == [(len(rows[1][1].encode()),) * 2]  # a copy of an earlier document
    assert sorted(c for _, c in got[0])[0] == 0 and got[4] == [(0, 0)]
    assert got[2][0][1] > 0.5 * got[2][0][0]  # near copy: most chunks survive one changed word
    assert repeated_chunks(empty).count() == 0


def test_short_passages_in_other_surroundings(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz     ", k=n))
    texts = []
    for _ in range(200):
        passage = letters(300)
        texts += [letters(rng.randrange(200, 400)) + passage + letters(300) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: sum(c.size for c in r.repeated) for r in repeated_chunks(docs).collect()}
    second = [found[i] for i in range(1, 400, 2)]
    assert sum(n == 0 for n in second) <= 2 and sum(second) > 0.6 * 300 * 200
    assert not any(found[i] for i in range(0, 400, 2))


def test_a_common_ending_is_no_repeated_passage(spark):
    rng = random.Random(4)
    texts = [_words(rng, 60) + "." for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert repeated_chunks(docs).where("size(repeated) > 0").count() == 0


def test_web_archive_of_odd_pages(spark, tmp_path):
    """A NULL id, NULL columns, repeated rows, equal payloads and a URL longer than usual headers."""
    from logvault.llm.corpus import web_archive

    pages = [(3, "u", "same"), (1, "v" * 70_000, "same"), (2, None, None), (4, "u", ""), (None, "w", "same"), (None, "x", "alone"), (5, "u", "é" * 700_000), (6, "u", "twice"), (6, "u", "twice")]
    kinds = "page_id bigint, url string, html string"
    spark.createDataFrame(pages, kinds).write.parquet(f"{tmp_path}/some/pages.parquet")
    first = {}
    for key, _, html in pages:
        first[html or ""] = min((k for k, _, h in pages if (h or "") == (html or "") and k is not None), default=None)
    want, seen = Counter(), set()
    for key, _, html in pages:
        payload = (html or "").encode()
        again = key != first[html or ""] or (key, payload) in seen
        seen.add((key, payload))
        want[key, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response", first[html or ""] if again else None] += 1
    assert Counter(map(tuple, web_archive(spark, f"{tmp_path}/some").collect())) == want
    spark.createDataFrame([], kinds).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert web_archive(spark, f"{tmp_path}/none").count() == 0


def test_quality_counts(spark):
    """Each count against a plain version, and the ratio of a text in a trusted text's words."""
    rng = random.Random(11)
    texts = [None, "", " \n\n", "a\n\nb\na \na\r\na", "x | y x | y x | y", "é <b> ü\n" * 30] + [" ".join(rng.choice(["a", "b#", "ñ", "\n", "  "]) for _ in range(rng.randrange(90))) for _ in range(60)]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        want[i] = (*counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, trusted string, _quality int")
    found = quality_verdicts(docs, spark.createDataFrame([], "doc_id bigint, quality int"), into="found")
    assert found.columns == [*docs.columns, "found"]
    assert {r.doc_id: tuple(r.found)[:6] for r in found.collect()} == want

    good, other = [" ".join(rng.choice(words) for _ in range(200)) for words in (["ember", "fjord", "grove"], ["spam", "junk", "noise"]) for _ in range(30)][:30], ["spam junk noise " * 70] * 30
    docs = spark.createDataFrame(list(enumerate(good + other)), "doc_id bigint, text string")
    ratio = {r.doc_id: r.q.llr for r in quality_verdicts(docs, spark.createDataFrame([(i, 1) for i in range(15)], "doc_id bigint, quality int"), into="q").collect()}
    assert min(ratio[i] for i in range(30)) > 0 > max(ratio[i] for i in range(30, 60))
