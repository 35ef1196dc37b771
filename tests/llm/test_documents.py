"""Language, quality, personal data, benchmark leaks and mixing on small tables."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import rows
from windload.llm import decontamination, language, mixing, pii, quality, queries


# Invented texts: each language is a vocabulary of its own.
def _text(lang, seed):
    rng = np.random.default_rng(seed)
    vocabulary = {"aa": "kata miru sona hito waga".split(), "bb": "schund grolt pfirn zwerk blosch".split(), "cc": "дом река лес поле вода".split()}
    return " ".join(rng.choice(vocabulary[lang], 30))


def test_language_of_held_out_texts(spark):
    langs = {i: ("aa", "bb", "cc")[i % 3] for i in range(90)}
    docs = rows.documents(spark, [_text(langs[i], i) for i in range(90)], langs)
    model = language.fit_language_model(docs.filter("doc_id < 60"))
    got = language.identify_languages(docs.filter("doc_id >= 60"), model).collect()
    assert len(got) == 30 and all(r.lang_pred == langs[r.doc_id] and 0.5 < r.score <= 1 for r in got)


def test_scores_equal_a_regression_on_the_explicit_kernel(spark):
    langs = {i: ("aa", "bb", "cc")[i % 3] for i in range(40)}
    texts = [_text(langs[i], i) for i in range(40)]
    docs = rows.documents(spark, texts, langs)
    grams = [set(np.flatnonzero(language.present_grams(text))) for text in texts]
    kernel = np.array([[len(a & b) / (len(a) * len(b)) ** 0.5 for b in grams[:30]] for a in grams])
    values, vectors = np.linalg.eigh(kernel[:30])
    features = np.hstack([kernel @ (vectors / np.sqrt(values)), np.ones((40, 1))])
    goal = np.where(np.arange(30)[:, None] % 3 == np.arange(3), 1.0, -1.0)
    known = features[:30]
    weights = np.linalg.solve(known.T @ known + 0.05 * 30 / 31 * np.eye(31), known.T @ goal)
    want = np.clip(((features @ weights).max(axis=1) + 1) / 2, 0, 1)
    got = language.identify_languages(docs, language.fit_language_model(docs.filter("doc_id < 30"))).orderBy("doc_id").collect()
    assert np.allclose([r.score for r in got], want, atol=1e-4)


def test_copies_teach_a_language_once(spark):
    texts = [_text("aa", 1), _text("aa", 2), _text("bb", 3)]
    once = language.fit_language_model(rows.documents(spark, texts, {0: "aa", 1: "aa", 2: "bb"}))
    copies = language.fit_language_model(rows.documents(spark, [*texts, *texts[:1] * 50], dict.fromkeys(range(53), "aa") | {2: "bb"}))
    assert once.languages == copies.languages and np.array_equal(once.weights, copies.weights)


def test_language_of_odd_texts(spark):
    docs = rows.documents(spark, [*rows.ODD_TEXTS, "123 !!", _text("aa", 1)], {3: None}, extra=True)
    model = language.fit_language_model(rows.documents(spark, [_text("aa", 1), _text("bb", 2)], {0: "aa", 1: "bb"}))
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 6, 9)] == ["und"] * 5 and got[10].lang_pred == "aa"
    nothing = language.fit_language_model(docs.filter("doc_id < 0"))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}
    assert language.identify_languages(docs.filter("doc_id < 0"), model).count() == 0


def test_quality_learned_from_few_labels(spark):
    texts = []
    for i in range(240):
        text = " ".join(rows.words(i, 40))
        texts.append(f"{text.upper().replace(' ', '!! ')}" if i % 4 == 0 else text + ".")
    docs = rows.documents(spark, [*texts, None, " "], extra=True)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(80)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    got = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    assert np.mean([got[i].accepted == (i % 4 != 0) for i in range(80, 240)]) > 0.97
    assert not got[240].accepted and got[241].quality_score == 0
    kept = quality.accepted_documents(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.accepted}
    unlabelled = quality.fit_quality_model(docs, labels.filter("doc_id < 0"))
    assert quality.score_quality(docs, unlabelled).filter("accepted").count() == 240


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(part) < 256 for part in match.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    found = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_fixed_patterns_equal_plain_search():
    rng = np.random.default_rng(5)
    pieces = ["a.b", "@", "x-1.org", "1.2.3.4", "300.1.1.1", " ", "-", "4111 1111 1111 1111", "+1 (202) 555-0101", ".", "é", "7", "\n", "0005", "+", "@@", "a@b.c"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(1, 12)))
        assert pii.base_spans(text) == _plain_spans(text), text
    assert pii.base_spans("1" * 200_000 + "a" * 100_000 + "@") == []


def test_field_adds_what_has_no_fixed_form():
    field = pii.train_field()
    # Made-up secret and account number.
    texts = ['the token = "77aa0192bbccdde1f2a3b4c5d6e7f809" was here', "pay iban DE12 5001 0517 0648 4898 90 now", "in 2019 about 40 people came at 10:15", "plain words only", ""]
    found = pii.find_spans(texts, field)
    assert [[s[0] for s in spans] for spans in found] == [["secret"], ["account"], [], [], []]
    assert texts[0][found[0][0][1] : found[0][0][2]].startswith('"77aa')


def test_field_finds_groups_and_secrets_of_letters():
    # Made-up account numbers, passwords and tokens.
    cases = [
        ("pay iban [GB82 WEST 1234 5698 7654 32] now", "account"), ("send to [GB29 NWBK 6016 1331 9268 19] today", "account"),
        ("his password: [sunflower] was old", "secret"), ('a token = "[hGtRfDeSwAqYxCvB]" in there', "secret"), ("set password = [moonlight] here", "secret"),
    ]
    field = pii.train_field()
    for marked, kind in cases:
        text = marked.replace("[", "").replace("]", "")
        hidden = marked[marked.index("[") + 1 : marked.index("]")]
        spans = pii.find_spans([text], field)[0]
        assert [s[0] for s in spans] == [kind] and text[spans[0][1] : spans[0][2]].strip('"') == hidden, (text, spans)
    plain = ["the key to success is a secret of the trade", "they lost the password and the token of trust", "THE TEAM WON 3 GAMES IN 2020 AND LOST 4"]
    assert pii.find_spans(plain, field) == [[], [], []]


def test_masking_keeps_rows_and_columns(spark):
    docs = rows.documents(spark, [*rows.ODD_TEXTS, "mail a@b.org or +1 (202) 555-0101 now"], extra=True)
    got = {r.doc_id: r for r in pii.mask_personal_data(docs).collect()}
    assert got[9].text == "mail [email] or [phone] now" and got[0].text is None and got[4].text == "two words"
    assert pii.mask_personal_data(docs).columns == docs.columns
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert found[9].spans == "email:5:12,phone:16:33" and found[0].spans == "" and found[9].n_phone == 1


def test_benchmark_items_are_found_through_edits(spark):
    items = [rows.words(500 + k, 15 + 9 * k) for k in range(6)]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(90, None), (91, "too short")], "item_id long, text string")
    texts, want = [*rows.ODD_TEXTS, "this is too short to tell"], {(9, 91, 0)}
    for k, item in enumerate(items):
        for edits in (0, 1, 2):
            changed = list(item)
            for e in range(edits):
                changed[(5 + 7 * e) % len(item)] = "changed"
            want.add((len(texts), k, edits))
            texts.append(" ".join(rows.words(900 + k, 31) + [w.upper() for w in changed] + rows.words(950 + k, 17)))
    texts += [" ".join(item[: len(item) // 2]) for item in items]  # half an item is none
    docs = rows.documents(spark, texts, extra=True)
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == want
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _, _ in want}
    assert decontamination.find_contamination(docs, benchmark.filter("item_id < 0")).count() == 0


def test_short_items_are_found_word_for_word(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    texts = ["so Kata  miru sona then", "kata miru", "kata miru sano", "hito", None, " ".join(rows.words(1, 90_000)) + " kata miru sona"]
    items = [(1, "kata miru sona"), (2, "Hito"), (3, "kata miru sona"), (4, "of seven words there is no copy"), (5, " "), (6, None)]
    docs = rows.documents(spark, texts, extra=True)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {tuple(r) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == {(0, 1, 1, 3, 0), (0, 3, 1, 3, 0), (3, 2, 0, 1, 0), (5, 1, 90_000, 3, 0), (5, 3, 90_000, 3, 0)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {1, 2, 4}


@pytest.mark.parametrize("length", [30, 59])
def test_recall_at_the_edit_limit(length):
    rng, items, texts = np.random.default_rng(length), [], []
    for k in range(150):
        item = rows.words(1000 + k, length)
        items.append((k, " ".join(item)))
        edited = list(item)
        places = rng.choice(length, length // 5, replace=False) if k % 2 else np.arange(length // 5) * 5
        for place in sorted(places, reverse=True):
            edited[place : place + 1] = [[f"new{place}"], [], [edited[place], f"more{place}"]][k % 3]
        texts.append(decontamination.word_hashes(" ".join(rows.words(5000 + k, 70) + edited + rows.words(9000 + k, 70))))
    index = decontamination.build_index(items, 0.7, 0.95)
    found = {(text, item) for text, item, *_ in decontamination.find_items(index, texts, 0.2)}
    assert found <= {(k, k) for k in range(150)} and len(found) >= 0.95 * 150


def test_alignment_equals_plain_edit_distance():
    rng = np.random.default_rng(2)
    for _ in range(200):
        item, region = (rng.integers(0, 5, n).astype(np.uint64) for n in rng.integers(1, 12, 2))
        cost = [0] * (len(region) + 1)
        for word in item:
            row = [cost[0] + 1]
            for j, other in enumerate(region):
                row.append(min(cost[j] + int(word != other), cost[j + 1] + 1, row[j] + 1))
            cost = row
        assert decontamination.aligned_edits(item, region)[0] == min(cost)


def test_mix_comes_near_its_targets(spark):
    texts = [" ".join(rows.words(i, 5 + i % 17)) for i in range(900)]
    sources = {i: ("big", None, "small")[0 if i % 10 < 7 else 1 if i % 10 < 9 else 2] for i in range(900)}
    docs = rows.documents(spark, [*texts, None, ""], sources=sources, extra=True)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == 902 and sum(r.size for r in got) == sum(len(t.split()) for t in texts)
    total = sum(r.size for r in got)
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert abs(sum(t for t, _ in {s: t for s, t in targets.items()}.values()) - total) < 1e-6
    for source, (target, size) in targets.items():
        assert target <= 3 * size + 1e-9
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 25
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copies"]
    assert {(r.doc_id, r.copies) for r in mixed.collect()} == {(r.doc_id, r.copies) for r in got if r.copies}
    assert mixing.mix_sources(docs.filter("doc_id < 0")).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 20), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), 1.0, 3.0).collect()}
    assert got["a"] == pytest.approx(30) and got["c"] == pytest.approx(60) and got[None] == 0 and got["b"] == pytest.approx(940)


def test_held_out_accuracy_on_landed_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = queries.identify_document_languages(spark, folder).filter("held_out").join(truth, "doc_id")
    assert got.filter("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.score_document_quality(spark, folder).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("accepted") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97
