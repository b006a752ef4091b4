"""The corpus pipeline on small made-up documents, with odd rows and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    item, passage, base = prose(40), prose(60), prose(200)
    texts = {
        1: base, 2: base + " more", 3: base, 4: "short text", 5: None, 6: "", 7: "again and again " * 80,
        8: prose(100) + " " + item + " " + prose(60), 9: prose(90) + " " + passage + " " + prose(90), 10: prose(90) + " " + passage + " " + prose(90), 11: prose(300),
    }
    names = "doc_id bigint, text string, lang string, source string, n_chars bigint, _key int, _text_id string, _quality int, _kept int, row int, key string"
    rows = [(i, t, "xx", "made up", len(t or ""), 1, "a", 2, 3, 4, "b") for i, t in texts.items()]
    folder = f"{tmp_path}/tables"
    spark.createDataFrame([*rows, rows[-1], (None, *rows[-1][1:])], names).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (11, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == before.columns
        kept[name] = sorted((r.doc_id for r in docs.collect() if r.doc_id is not None))
    assert kept["quality rules"] == [1, 2, 3, 8, 9, 10, 11, 11]
    assert kept["near duplicates"] == kept["repeated strings"] == [1, 8, 9, 10, 11]
    assert kept["decontamination"] == [1, 9, 10, 11]
    left = {r.doc_id: r for r in docs.collect()}
    assert passage not in left[9].text + left[10].text and left[9].n_chars == len(left[9].text)
    assert left[1].text == base and left[1]._key == 1 and left[1].key == "b"

    packed = corpus_pipeline.run(spark, folder).collect()
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert {r.doc_id for r in packed} == {1, 9, 10, 11} and max(filled.values()) <= 2048
