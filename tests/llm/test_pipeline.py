"""The corpus pipeline as a whole, on documents made up for the test."""

import os

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy_and_only_its_result(spark, tmp_path):
    draw, words = np.random.default_rng(5), [f"{a}{b}" for a in ("ri", "to", "la", "me", "shu") for b in ("ver", "ken", "st", "ra")]
    good = {i: " ".join(draw.choice(words, 80)) + "." for i in range(120)}
    bad = {i: f"$$$ ### {i} $$$ ### !!!" for i in range(200, 320)}
    item = "seven brave sailors found a golden compass under the frozen lighthouse last winter"
    docs = good | bad | {400: good[3], 401: good[5] + " end", 402: good[7] + " " + item, 403: None}
    rows = [(i, text, "en") for i, text in docs.items()] + [(None, good[9], "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in good), 0) for i in good | bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "token_ids", "n_tokens"]
    kept = [r.doc_id for r in found.collect()]
    # Copies: the larger id of equal texts stays, the smaller one of near copies; 7 stands for 402.
    assert len(kept) == len(set(kept)) and not set(kept) & (set(bad) | {3, 401, 402, None})
    assert {400, 5, 9} <= set(kept) and len(set(kept) & set(good)) >= 117
    assert len(set(os.listdir(folder)) - before) == 1
