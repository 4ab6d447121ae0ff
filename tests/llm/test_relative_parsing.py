"""Removal of repeated passages against a brute-force version. All texts are made up for the tests."""

import random

import pytest

from ridelens.llm import relative_parsing
from ridelens.llm.relative_parsing import remove_repeated_passages

COLUMNS = "doc_id bigint, text string, row string, part int, n_words int"


def _documents():
    pick = random.Random(5)
    words = ["".join(pick.choices("aeinrst", k=3)) for _ in range(300)]
    passages = [pick.choices(words, k=k) for k in (12, 13, 14, 40)]
    docs = []
    for i in range(60):
        text = pick.choices(words, k=pick.randint(0, 60))
        for passage in pick.sample(passages, 2):
            at = pick.randint(0, len(text))
            text[at:at] = passage
        docs.append((i, " ".join(text)))
    docs += [(70, docs[3][1]), (70, docs[3][1]), (71, "  \t" + docs[4][1].replace(" ", " \n ")), (72, None), (73, ""),
             (2, docs[8][1] + " of another text"), (None, docs[9][1]), (74, " ".join(words[:3] * 30)), (75, "É ß 中文")]
    return docs


def _expected(docs, size):
    def rank(doc_id):
        return float("-inf") if doc_id is None else doc_id

    first = {}
    for doc_id, text in docs:
        words = (text or "").split()
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, rank(doc_id)), rank(doc_id))
    found = []
    for doc_id, text in docs:
        words = (text or "").split()
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < rank(doc_id)
                for j in range(i, i + size)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone) if gone else text
        found.append((doc_id, kept, len(words), len(gone)))
    return sorted(found, key=str)


@pytest.mark.parametrize("size, common, part_bytes", [(13, 10_000, 8 << 20), (13, 3, 2_000), (4, 2, 500)])
def test_equals_brute_force(spark, monkeypatch, size, common, part_bytes):
    """Also when common anchors are split by window, and when the texts are spread over many parts."""
    monkeypatch.setattr(relative_parsing, "COMMON", common)
    monkeypatch.setattr(relative_parsing, "PART_BYTES", part_bytes)
    docs = _documents()
    table = spark.createDataFrame([(i, t, "row", 1, 2) for i, t in docs], COLUMNS).repartition(3)
    rows = remove_repeated_passages(table, size=size, report="words").collect()
    assert sorted(((r.doc_id, r.text, *r.words) for r in rows), key=str) == _expected(docs, size)
    assert all((r.row, r.part, r.n_words) == ("row", 1, 2) for r in rows)


def test_empty_table(spark):
    found = remove_repeated_passages(spark.createDataFrame([], COLUMNS))
    assert found.columns == ["doc_id", "text", "row", "part", "n_words"] and found.count() == 0
