"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from ridelens.llm.variable_grams import edit_keys, spelling_variants


def _near(a, b):
    """Whether one edit turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def _words():
    pick = random.Random(2)
    words = []
    for i in range(60):
        word = "".join(pick.choices(["an", "tion", "er", "é", "ss", "o"], k=pick.randint(3, 6)))
        words += [word] * pick.choice([1, 3, 40, 500])
        for _ in range(6):
            at = pick.randrange(len(word) + 1)
            word = word[:at] + pick.choice(["", "a", "s", "é"]) + word[at + pick.randint(0, 1):]
            words += [word] * pick.choice([1, 2, 4, 30])
    return words


def test_equals_comparison_of_all_pairs(spark):
    words = _words()
    rows = spark.createDataFrame([(w, 1, "f") for w in [*words, None, ""]], "word string, n int, form string").repartition(4)
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    form, expected = {}, []
    for word, n in counts.items():
        near = [w for w in counts if _near(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        expected.append((word, form[word], n, len(near), counts.get(form[word])))
    found = spelling_variants(rows).collect()
    assert sorted((r.word, r.form, r.n, r.n_near, r.form_n) for r in found) == sorted(expected)
    for row in found:
        root = row.word
        while form[root]:
            root = form[root]
        assert row.root == root
    assert any(r.form and r.root != r.form for r in found)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("short",)], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


@pytest.mark.parametrize("frequent", [set(), {"an", "ant", "nt", "ti"}, {"an", "nt", "ti", "io", "on", "ant", "nti", "anti"}])
def test_near_words_share_a_key(frequent):
    """Whatever is frequent, words one edit apart meet at the place of the edit."""
    word = "antiantion"
    for i in range(len(word) + 1):
        for other in (word[:i] + "x" + word[i + 1:], word[:i] + "n" + word[i:], word[:i] + word[i + 1:]):
            if other != word:
                assert {(p, k) for p, _, k in edit_keys(word, frequent)} & {(p, k) for p, _, k in edit_keys(other, frequent)}
