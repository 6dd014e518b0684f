"""Shards, sequences, pieces and vector search against their rules, libraries and brute force."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from releasewatch.llm import neighbours, packing, pieces, sharding

# Made-up texts with white space and characters that tokenizers treat in their own ways.
TEXTS = [None, "", " ", "a", "  a  b ", "x▁y", "▁▁", "a\n\n b\t", "ﬁ①　\xa0é😀", "</s><s><|endoftext|>", "a" * 3000,
         "it's  don't\r\n\x1c\x85x", "word " * 5000, "日本語のテキスト です", " " * 1_000_000]


@pytest.fixture()
def texts(spark, odd):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    stored = spark.read.parquet(f"{odd}/documents.parquet").select(F.col("doc_id") + 1000, "text", F.lit(1))
    return spark.createDataFrame(rows, "doc_id long, text string, shard int").union(stored)


def test_shards_differ_by_one_row(texts):
    for rows, shards in ((texts, 16), (texts.limit(5), 16), (texts.limit(0), 16), (texts.withColumn("doc_id", F.lit(None)), 3)):
        found = sharding.with_shards(rows, "doc_id", shards).collect()
        slots = defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        assert len(found) == rows.count()
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots[s]) for s in range(shards)]
        assert max(sizes) - min(sizes) <= 1


def test_most_rows_stay_when_a_shard_is_added(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    old, new = ({r.doc_id: r.shard for r in sharding.with_shards(rows, "doc_id", n).collect()} for n in (16, 17))
    assert sum(old[i] != new[i] for i in old) < 0.3 * len(old)


def test_pieces_equal_the_library(texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = texts.select("text", pieces.encoded(F.col("text"), file).alias("ids")) \
        .withColumn("back", pieces.decoded(F.col("ids"), file)) \
        .withColumn("both", pieces.round_trip(F.col("text"), file)).collect()
    for r in rows:
        expected = model.encode(r.text or "", add_eos=True)
        assert r.ids == expected and r.back == model.decode(expected)
        assert tuple(r.both) == (r.ids, r.back)


def test_sequences_hold_every_token_once(texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    cut = packing.cut(texts, os.path.join(folder, "byte_bpe_50k.json"), 2, 1024)
    ids = defaultdict(list)
    for r in cut.orderBy("doc_id", "piece").collect():
        assert r.length == len(r.tokens) // 4 <= 1024 and (r.piece == 0 or r.length == 1024)
        ids[r.doc_id].append((r.start, np.frombuffer(r.tokens, "<u4").tolist()))
    for i, text in enumerate(TEXTS):
        found = [t for _, tokens in ids[i] for t in tokens]
        assert found == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [s for s, _ in ids[i]] == [sum(len(t) for _, t in ids[i][:k]) for k in range(len(ids[i]))]
    rows = packing.with_sequences(cut.drop("tokens"), 1024).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert Counter((r.doc_id, r.piece) for r in rows) == Counter((r.doc_id, r.piece) for r in cut.collect())
    for held in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)]).tolist()]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 1024
    least = max(sum(r.length for r in rows) / 1024, sum(r.length > 512 for r in rows))
    assert len(sequences) <= 1.02 * least + 1
    assert packing.with_sequences(cut.drop("tokens").limit(0), 1024).count() == 0


def test_local_search_empties_a_bin():
    # Longest first leaves three bins; two hold everything.
    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 10, 10]
    for held in ([lengths, 100], [[4, 3, 3, 2, 2, 2, 2, 2], 10]):
        found = packing.pack(*held)
        assert len(found) == -(-sum(held[0]) // held[1])
        assert sorted(p for b in found for p in b) == list(range(len(held[0])))


def brute_force(rows, k):
    size = max(len(v) for _, v in rows if v)
    sound = [(i, v) for i, v in rows if v and len(v) == size and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    ids, stored = np.array([i for i, _ in sound]), np.array([v for _, v in sound], np.float64)
    out = {}
    for i, v in sound:
        if i % 20 == 0:
            scores = stored @ np.array(v, np.float64)
            out[i] = [(ids[j], scores[j]) for j in np.lexsort((ids, -scores.round(12))) if ids[j] != i][:k]
    return out


@pytest.mark.parametrize("kind", ["stored", "made up"])
def test_nearest_vectors(spark, sf001, kind):
    if kind == "stored":
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    else:
        # Made-up vectors of all lengths, with a large group of equal ones and some that can't take part.
        draw = np.random.default_rng(3).normal(size=(3000, 16)) * np.random.default_rng(4).uniform(0.1, 5, (3000, 1))
        rows = [(i, [float(np.float32(x)) for x in (draw[0] if i % 3 == 0 else draw[i])]) for i in range(3000)]
        rows += [(4000, None), (4020, []), (4040, [0.0] * 16), (4060, [float("nan")] * 16), (4080, [None] * 16),
                 (4100, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS rank", "'x' AS cell")
    found = defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    expected = brute_force(rows, 20)
    assert found.keys() == expected.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert sum(hits) >= 0.95 * sum(map(len, expected.values()))
    assert all(len(found[q]) == len(expected[q]) for q in expected)
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_one_longer_vector_leaves_the_others_in(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0, 3.0])],
                                  "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(frame, F.lit(True)).orderBy("query_id").collect()] == \
        [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]


def test_few_vectors_give_all_others(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()] == \
        [(0, 1, 2, 1.0), (0, 2, 1, 0.5)]
