"""Exact copies, near copies and shared lines against brute force."""

import random
from collections import Counter, defaultdict

import pytest

from releasewatch.llm import exact_dedup, line_dedup, near_dedup


@pytest.fixture()
def odd_docs(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet")


def test_exact_copies(spark, odd_docs, scratch):
    docs = odd_docs.selectExpr("*", "1 AS row", "'x' AS digest")
    rows = exact_dedup.DigestIndex(spark, scratch, 4).add(docs).collect()
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.text or ""].append(r.doc_id)
    groups = Counter((max(ids), len(ids)) for ids in texts.values())
    assert len(rows) == docs.count()
    assert Counter((r.keep_id, r.group_size) for r in rows if r.kept) == groups
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_index_goes_on_with_later_batches(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    first = batch((1, "a"), (2, "a"), (3, None), (4, ""))
    index = exact_dedup.DigestIndex(spark, scratch, 4)
    assert {r.doc_id for r in index.add(first).collect() if r.kept} == {2, 4}
    later = exact_dedup.DigestIndex(spark, scratch, 4)
    assert {(r.doc_id, r.keep_id, r.kept) for r in later.add(batch((9, "a"), (8, "new"))).collect()} == \
        {(9, 2, False), (8, 8, True)}
    assert {r.doc_id for r in later.add(first).collect() if r.kept} == {2, 4}
    assert later.read().count() == 3 and later.add(first.limit(0)).count() == 0


def test_repeated_rows_stay_once(spark, scratch):
    docs = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (1, "b", 6), (2, "c", 7)], "doc_id long, text string, _id int")
    kept = exact_dedup.without_copies(docs, exact_dedup.DigestIndex(spark, scratch, 4))
    assert sorted(kept.collect()) == [(1, "a", 5), (1, "b", 6), (2, "c", 7)]


def components(sets, percent):
    """Smallest id reachable by links, by comparing all pairs that share a shingle."""
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    shared = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return {i: find(i) for i in sets}


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies_of_stored_documents(spark, sf001, size):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sets = {r.doc_id: shingle_set(r.text, size) for r in docs.collect()}
    found = near_dedup.near_duplicates(docs, size, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, 80)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def made_up(rng):
    """Makers of texts from made-up words: a new one, and a copy with some words changed."""

    def words(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    def edited(own, n):
        own = list(own)
        for k in rng.sample(range(len(own)), n):
            own[k] = f"e{rng.randrange(10 ** 6)}"
        return own

    return words, edited


def test_near_copies_beside_likelier_looking_ones(spark):
    # Made-up words: of three versions two are near copies, and the third just misses the bound with both.
    words, edited = made_up(random.Random(8))
    texts = []
    for _ in range(300):
        own = words(200)
        texts += [edited(own, 2), edited(own, 4), edited(own, 3)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == components({i: shingle_set(t, 4) for i, t in rows}, 80)


def test_original_with_many_copies_that_differ(spark):
    # Made-up words: each copy is near the original only, not near any other copy.
    words, edited = made_up(random.Random(9))
    base = words(200)
    rows = [(i, " ".join(edited(base, 5 if i else 0))) for i in range(3000)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80).collect()
    assert len(found) == 3000 and {r.component_id for r in found} == {0}


def test_near_copies_at_the_bound_and_in_a_large_group(spark):
    # Made-up words: a group of 1500 near copies, chains of edits, and unrelated texts with one shared passage.
    rng = random.Random(5)
    words, edited = made_up(rng)

    base, passage, texts = words(120), words(60), []
    texts += [edited(base, rng.randrange(3)) for _ in range(1500)]
    for _ in range(150):
        own = words(100)
        for _ in range(4):
            texts.append(own)
            own = edited(own, rng.randrange(1, 4))
    texts += [passage + words(40) for _ in range(300)]
    rng.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(9000, None), (9001, ""), (9002, " \n"), (9003, "One"),
                                                              (9004, "oNE ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS id", "'x' AS component")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, 4, 80).collect()}
    assert found == components({i: shingle_set(t, 4) for i, t in rows}, 80)
    kept = near_dedup.without_near_copies(docs, 4, 80)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(found.values())
    assert near_dedup.near_duplicates(docs.limit(0), 4, 80).count() == 0


def test_texts_that_share_a_doc_id_are_told_apart(spark):
    # Made-up words: document 1 stands for a near copy of document 0 and for an unrelated text.
    words, edited = made_up(random.Random(10))
    one, other = words(200), words(200)
    docs = spark.createDataFrame([(0, " ".join(one)), (1, " ".join(edited(one, 1))), (1, " ".join(other)), (None, " ".join(one))],
                                 "doc_id long, text string")
    assert sorted(r.text for r in near_dedup.without_near_copies(docs).collect()) == sorted(map(" ".join, (one, other)))


def test_pages_below_the_bound_cost_few_comparisons(spark, monkeypatch):
    # Made-up words: pages of one template that all share seven tenths of their shingles.
    words, _ = made_up(random.Random(11))
    template, compared = words(490), []
    confirmed = near_dedup.confirmed

    def counted(pairs, *rest):
        compared[-1] += pairs.count()
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "confirmed", counted)
    for n in (300, 600):
        compared.append(0)
        docs = spark.createDataFrame([(i, " ".join(template + words(105))) for i in range(n)], "doc_id long, text string")
        assert all(r.kept for r in near_dedup.near_duplicates(docs, 4, 80).collect())
    assert compared[1] <= 2.5 * compared[0] + 100 and compared[1] < 20 * 600


def test_shared_lines_go(spark):
    rows = [(i, f"own {i}\n  Footer \n\nsites {i % 9}", f"s{i % 12}") for i in range(108)]
    rows += [(200, None, "s1"), (201, "", None), (202, "Footer", None), (203, "Footer\nFooter\nx", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS n_lines")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.without_boilerplate(docs).collect()}
    assert found[5] == ("own 5\n\nsites 5", 4, 1)
    assert found[200] == (None, 0, 0) and found[201] == ("", 1, 0)
    assert found[202] == ("", 1, 1) and found[203] == ("x", 3, 2)
    assert line_dedup.without_boilerplate(docs.limit(0)).count() == 0


def test_shared_lines_of_stored_documents(spark, odd_docs):
    sites = defaultdict(set)
    rows = odd_docs.collect()
    for r in rows:
        for line in (r.text or "").split("\n"):
            if r.source is not None and line.strip():
                sites[line.strip()].add(r.source)
    expected = Counter((r.doc_id, r.text if r.text is None else "\n".join(
        x for x in r.text.split("\n") if len(sites[x.strip()]) < 10)) for r in rows)
    found = line_dedup.without_boilerplate(odd_docs)
    assert Counter((r.doc_id, r.text) for r in found.collect()) == expected
