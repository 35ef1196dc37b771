"""Small document tables for tests, odd rows included, and plain versions of what operators compute."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu".split()


def words(seed: int, n: int) -> list[str]:
    """n made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def documents(spark, texts, langs=None, sources=None, extra=False):
    """A documents table with ids 0, 1, ...; `extra` adds columns whose names operators use themselves."""
    rows = [
        (i, text, (langs or {}).get(i, "en"), (sources or {}).get(i, f"s{i % 3}"), None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    if extra:
        for name in ("size", "place", "copy", "key", "part", "component", "label", "row", "words"):
            df = df.selectExpr("*", f"'theirs' AS {name}")
    return df


ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "one", " ", "é" * 5000, "x " * 3000]


def shingles(text, width):
    found = (text or "").encode().lower().split()
    if not found:
        return set()
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))}


def components(texts, width, percent):
    """Smallest linked document per document, by comparing all pairs."""
    sets = [shingles(text, width) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group
