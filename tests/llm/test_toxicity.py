"""Toxicity: held-out accuracy, and the risk estimate on rows with a known answer."""

import numpy as np
from pyspark.sql import functions as F

from releasewatch.llm import toxicity


def test_held_out_documents_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    classifier = toxicity.train(docs, labels)
    rows = (toxicity.with_score(docs, classifier).join(labels, "doc_id")
            .filter(toxicity.held_out(F.col("doc_id"))).select("toxicity", "toxic").collect())
    toxic = np.array([r.toxicity for r in rows if r.toxic == 1])
    clean = np.array([r.toxicity for r in rows if r.toxic == 0])
    assert (toxic[:, None] > clean[None, :]).mean() > 0.95
    assert (toxic >= 0.7).mean() > 0.85
    assert (clean >= 0.7).mean() < 0.01


def test_unlabelled_toxic_texts_do_not_count_as_clean():
    # Made-up words; a third of the unlabelled texts are toxic.
    words = [toxicity.text_features(w) for w in ("zzbadzz alpha", "plain alpha")]
    found = toxicity.fit([words[0]] * 50, [words[0]] * 100 + [words[1]] * 200, 1 / 3)
    score = found.scorer()
    assert score("zzbadzz alpha") > 0.8 and score("plain alpha") < 0.2


def test_defined_results_without_examples(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a b" * 50000, "z")],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for frame in (docs, docs.limit(0)):
        rows = toxicity.with_score(frame, toxicity.train(frame, labels)).collect()
        assert len(rows) == frame.count() and all(0 <= r.toxicity <= 1 for r in rows)
