"""Stages of the corpus pipeline on small tables with odd rows."""

import numpy as np
import pytest

import corpus_pipeline

# All texts in this file are made up for the tests.
DOCS = "doc_id long, text string, lang string, source string"


def test_unlike_documents_with_repeated_or_missing_ids_stay(spark):
    texts = ["rivers run down to the sea", "a garden of yellow stones", "winter light on old windows", "silver music in the hall"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (7, texts[0]), (None, texts[1]), (None, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", f"s{k}") for k, (i, t) in enumerate(rows)], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, texts[0]), (1, texts[1]), (0, texts[2]), (0, texts[3])])
    packed = corpus_pipeline.pack_sequences(spark, kept, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in packed) == sorted((r.doc_id or 0, r.text) for r in kept.collect())


@pytest.mark.parametrize("marked", [lambda k: None, lambda k: 1 if k == 0 else None, lambda k: 0])
def test_quality_rejects_nothing_without_enough_labels(spark, tmp_path, marked):
    rng = np.random.default_rng(6)
    words = ["river", "stone", "light", "garden", "window", "paper", "winter", "yellow", "music", "silver"]
    texts = [" ".join(rng.choice(words, 30)).capitalize() + "." for _ in range(200)]
    docs = spark.createDataFrame([(k, t if k % 2 else t.upper().replace(" ", "!! "), "en", "a") for k, t in enumerate(texts)], DOCS)
    spark.createDataFrame([(k, marked(k)) for k in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 200
