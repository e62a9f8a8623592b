"""Small corpora with odd rows, built for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b c d", "tab\tand\r\nline  two  ", "it's we'll, don't! (12.5%) $$$", "élan ça — «vu» naïve",
    "Ünïcode no-break 　wide line", "\x1cseparator\x85next", "中文 текст עברית 😀😀", "a" * 3000, "é" * 400, "<|endoftext|> 100% | x",
    "word " * 900, "x\n" * 50,
]


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: odd texts, prose with near copies, a repeated text and an extra column."""
    rng = random.Random(7)
    names = ["".join(rng.choices("abcdeiorst", k=rng.randint(1, 9))) for _ in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        words = rng.choices(names, k=rng.randint(3, 400))
        texts.append(" ".join(words))
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "Changed."
            texts.append(" ".join(words))
    texts += [texts[20]] * 5 + ["SHOUT!! " * 30, "cell | " * 40]
    rows = [(i * 3 + 1, t, "en", f"s{i % 3}", None if t is None else len(t), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, length string").repartition(3)


@pytest.fixture(scope="session")
def empty(corpus):
    return corpus.limit(0)


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in corpus.select("doc_id", "text").collect()}
