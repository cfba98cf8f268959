"""Every stage keeps the columns and the clean documents, and drops what it must."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import docs_frame
from tests.llm.test_quality import language
from thermograph.llm.quality import REFERENCES


def test_stages_drop_copies_junk_and_leaks(spark, scratch):
    clean = [language(REFERENCES[s % 4], 400, s) for s in range(12)]
    item = language(REFERENCES[0], 40, 99)
    texts = [*clean, clean[3], clean[4].replace("ab", "AB", 1), "short", None, clean[5].replace(" ", "%%% "),
             language(REFERENCES[0], 300, 50) + " " + item]
    docs_frame(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{*range(14), 17}, {*range(12), 17}, {*range(12), 17}, set(range(12))]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(range(12))


def test_stages_decide_on_rows_with_missing_and_repeated_ids(spark, scratch):
    a, b, c, d = (language(REFERENCES[s % 4], 400, s) for s in range(4))
    item, shared = language(REFERENCES[0], 40, 99), language(REFERENCES[1], 30, 98)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def left(stage, texts, ids):
        rows = stage(spark, docs_frame(spark, texts, ids), scratch).collect()
        return sorted(((r.doc_id, r.text) for r in rows), key=str)

    assert left(corpus_pipeline.one_of_each_group, [a, a, b, b, c, c, d], [1, 1, None, None, None, 2, 2]) == sorted(
        [(1, a), (None, b), (2, c), (2, d)], key=str)
    kept = left(corpus_pipeline.without_repeated_strings, [a + shared, b + shared, c + shared], [5, 5, None])
    assert len(kept) == 3 and sum(shared in text for _, text in kept) == 1 and shared not in dict(kept)[None]
    assert left(corpus_pipeline.without_benchmark_items, [a, f"{b} {item}", f"{c} {item}", d], [7, 7, None, None]) == sorted(
        [(7, a), (None, d)], key=str)
