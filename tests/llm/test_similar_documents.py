"""Both similarity joins give the components that comparing all pairs gives."""

import numpy as np
import pytest

from tests.llm import rows
from windload.llm import minhash, ngram_join, similar_sets
from windload.llm.components import connected_components
from windload.llm.words import shingle_set, word_hashes


def _edited(seed, base, edits):
    rng = np.random.default_rng(seed)
    out = list(base)
    for place in rng.choice(len(out), edits, replace=False):
        out[place] = f"edit{seed}x{place}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts():
    found = list(rows.ODD_TEXTS)
    for group in range(6):
        base = rows.words(group, 40 * (group + 1))
        found += [" ".join(base), " ".join(base).upper()] + [_edited(group * 10 + k, base, 1 + k) for k in range(5)]
    shared = " ".join(rows.words(99, 60))
    found += [f"{shared} {' '.join(rows.words(200 + k, 90))}" for k in range(8)]
    return found


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_join_equals_all_pairs(spark, texts, width, percent):
    want = rows.components(texts, width, percent)
    assert len(set(want)) < len(want) - 10
    docs = rows.documents(spark, texts, extra=True)
    got = {r.doc_id: r for r in ngram_join.similar_documents(docs, width, percent).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(rows.shingles(t, width)) for t in texts]


def test_minhash_candidates_lose_no_link(spark, texts):
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(rows.documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == rows.components(texts, 5, 80)


def test_large_groups_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 8)
    base = rows.words(1, 120)
    texts = [_edited(k, base, 1 + k % 4) for k in range(60)]
    # A chain: each text differs from the next by two words, so links lead from end to end.
    chain, current = [], rows.words(2, 150)
    for k in range(30):
        current = list(current)
        current[5 * k], current[(5 * k + 70) % 150] = f"a{k}", f"b{k}"
        chain.append(" ".join(current))
    texts += chain
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(rows.documents(spark, texts), 3, 90).collect()}
    assert [got[i] for i in range(len(texts))] == rows.components(texts, 3, 90)


def test_texts_on_one_template_stand_alone(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 8)
    compared = []
    with_texts = similar_sets._links_in_blocks
    monkeypatch.setattr(similar_sets, "_links_in_blocks", lambda documents, placed, *rest: compared.append(placed.count()) or with_texts(documents, placed, *rest))
    template = rows.words(7, 150)
    texts = [" ".join(template + rows.words(300 + k, 100)) for k in range(120)]
    texts += [texts[5] + " end", texts[6] + " last words", None, ""]
    for width, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(rows.documents(spark, texts), width, percent).collect()}
        assert [got[i] for i in range(len(texts))] == rows.components(texts, width, percent)
    assert max(compared) <= 8


def test_one_document_of_each_group_stays(spark, texts):
    docs = rows.documents(spark, texts, extra=True)
    kept = ngram_join.distinct_documents(docs.unionByName(docs.filter("doc_id > 20")))
    assert kept.columns == docs.columns
    want = {i for i, low in enumerate(rows.components(texts, 5, 80)) if i == low}
    found = [r.doc_id for r in kept.collect()]
    assert set(found) == want and len(found) == len(want)
    assert {r["copy"] for r in kept.select("copy").collect()} == {"theirs"}


def test_empty_table(spark):
    empty = rows.documents(spark, ["x"]).filter("doc_id < 0")
    assert ngram_join.similar_documents(empty).count() == 0
    assert ngram_join.distinct_documents(empty).count() == 0


def test_overlaps_with_common_shingles():
    rng = np.random.default_rng(0)
    sets = sorted((np.unique(rng.integers(0, 40, 30)).astype(np.uint64) for _ in range(70)), key=len)
    got = similar_sets.overlaps(sets, 60)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            both = len(np.intersect1d(a, b))
            assert got[i, j] == (i != j and 100 * both >= 60 * (len(a) + len(b) - both))


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(60, 50), (50, 55), (70, 70), (-5, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: -5 for k in [*range(41), -5]} | {k: 50 for k in (50, 55, 60)}


def test_word_hashes_match_words():
    long = "ab cD\x0be " * 300_000
    assert len(word_hashes(long)) == 900_000 and len(np.unique(word_hashes(long))) == 3
    assert len(word_hashes("a b c")) == 2
    assert (word_hashes("ABC x") == word_hashes(" abc\tX")).all()
    assert (shingle_set("a b", 5) == shingle_set("A  B", 5)).all() and len(shingle_set("", 3)) == 0


def test_fingerprints_and_edited_copies(spark):
    texts = [" ".join(rows.words(k, 120)) for k in range(5)] + [None, "ab", "ab", ""]
    docs = rows.documents(spark, texts, extra=True)
    got = {r.doc_id: r for r in minhash.compare_with_next(docs).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        kept = len(text) - len(text) // 3
        edited = text[:kept] + following[: len(text) // 3]
        a, b = rows.shingles(text, 5), rows.shingles(edited, 5)
        assert got[i].n_chars == len(text)
        assert got[i].edited_fingerprint == minhash.fingerprint(edited).hex()
        assert abs(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
    assert got[6].fingerprint == got[7].fingerprint and got[7].near_next == 1
    assert minhash.compare_with_next(docs.filter("doc_id = 1")).first().near_next == 1
    assert minhash.compare_with_next(docs.filter("doc_id < 0")).count() == 0
