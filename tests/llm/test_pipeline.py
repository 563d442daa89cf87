"""Stages of corpus preparation on rows with null and repeated ids."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, cut_text string, copies int, rest string, times int"


def test_stages_keep_rows_with_null_and_repeated_ids(spark, scratch):
    pick = random.Random(11)
    texts = [" ".join(f"{pick.choice('bdfgk')}{pick.choice('aeiou')}{pick.randrange(10 ** 5)}" for _ in range(120)) for _ in range(5)]
    rows = [(i, t, "en", "s", len(t), "x", 9, "y", 9) for i, t in [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (8, texts[3]), (8, texts[4])]]
    docs, seen = spark.createDataFrame(rows, DOCS), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        seen.append(sorted(((r.doc_id or 0, r.text) for r in docs.collect())))
    once = sorted((r[0] or 0, r[1]) for r in set(rows))
    assert seen[0] == sorted((r[0] or 0, r[1]) for r in rows)
    assert seen[1] == seen[2] == once and sorted(set(seen[3])) == once
    assert corpus_pipeline.encoded(spark, docs, scratch).count() == len(seen[3])
