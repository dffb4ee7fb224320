"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from catalog_search.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def expected(counts):
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


def variants(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    rows = spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.mark.parametrize("part_words", [20_000, 4])
def test_random_words(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    draw = random.Random(1)
    words = ["".join(draw.choices("abé", k=draw.randrange(5, 9))) for _ in range(250)]
    counts = {w: draw.randrange(3, 40) for w in words}
    texts = [" ".join(w for w in counts if counts[w] > i) for i in range(40)]
    assert variants(spark, texts) == expected(counts)


def test_what_counts_as_a_word(spark):
    texts = ["Hello hello-HELLO, hell hell hell", None, "", "ÀBCDE àbcde Àbcde ÀBCDE", "ÀBCDE àbcde àbcde", "jello jello twice7twice"]
    assert variants(spark, texts) == expected({"hello": 3, "Àbcde": 4, "àbcde": 3})


def test_very_long_words(spark):
    long = "acgt" * 3000
    counts = Counter({long: 8, long[:5000] + long[5001:]: 3, long[:-1] + "a": 4})
    assert variants(spark, [" ".join(counts.elements())]) == expected(counts)


def test_no_texts(spark):
    assert variants(spark, []) == set()
