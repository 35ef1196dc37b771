"""Removed passages equal those of a plain search over all windows."""

import random

import pytest

from tests.llm import rows
from windload.llm import hot_keys
from windload.llm.repeats import remove_repeats


def _plain(documents, length):
    """(kept text, removed) per (doc_id, text), by a dictionary of all windows."""
    split = lambda text: [w for w in (text or "").translate(dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if w]
    first = {}
    for doc, text in documents:
        words = split(text)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, (doc, i)), (doc, i))
    found = []
    for doc, text in documents:
        words = split(text)
        gone, seen = set(), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if first[window][0] < doc or window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        found.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passages = [rows.words(k, n) for k, n in enumerate((9, 10, 11, 15, 40, 90))]
    found = list(rows.ODD_TEXTS)
    for k in range(60):
        text = rows.words(100 + k, rng.randint(0, 60))
        for passage in rng.choices(passages, k=rng.randint(0, 4)):
            cut = rng.randint(0, 3)
            at = rng.randint(0, len(text))
            text[at:at] = passage[cut:]
        if text and k % 5 == 0:
            text[rng.randrange(len(text))] += "X"
        found.append("\t \n"[k % 3].join(text))
    found += [found[20]] * 12 + [found[21].upper(), "a b " * 30, " ".join(rows.words(500, 3000)) + " " + found[25]]
    # Texts over a few words only: many equal anchors with different surroundings.
    return found + [" ".join(rng.choices("abc", k=80)) for _ in range(20)]


@pytest.mark.parametrize("length", [1, 5, 10])
def test_equals_plain_search(spark, texts, length):
    got = remove_repeats(rows.documents(spark, texts, extra=True).repartition(7), length).collect()
    assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in got) == _plain(list(enumerate(texts)), length)
    assert all(sum(run.n_words for run in r.repeats) == r.n_removed and all(run.n_words >= length for run in r.repeats) for r in got)


def test_all_keys_shuffled(spark, texts, monkeypatch):
    monkeypatch.setattr(hot_keys, "MOST_HOT_KEYS", 1)
    got = remove_repeats(rows.documents(spark, texts), 10).collect()
    assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in got) == _plain(list(enumerate(texts)), 10)


def test_repeated_and_missing_ids(spark):
    passage, other = " ".join(rows.words(1, 30)), " ".join(rows.words(2, 30))
    table = [(4, f"{passage} end"), (4, f"{passage} end"), (4, f"start {passage}"), (7, f"{other} {passage}"), (None, other), (None, passage)]
    got = remove_repeats(spark.createDataFrame(table, "doc_id long, text string")).collect()
    want = [(4, f"{passage} end"), (4, f"{passage} end"), (4, f"start {passage}"), (7, other), (None, ""), (None, "")]
    assert sorted(((r.doc_id or 9, r.text) for r in got)) == sorted((doc or 9, text) for doc, text in want)


def test_empty_table(spark):
    assert remove_repeats(rows.documents(spark, ["x"]).filter("doc_id < 0")).count() == 0
