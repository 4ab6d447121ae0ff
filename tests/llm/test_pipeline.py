"""The stages of the corpus pipeline on small folders. All documents are made up for the tests."""

import random

import pytest

import corpus_pipeline
from ridelens.llm.line_windows import remove_repeated_lines
from ridelens.llm.ordinal_quality import fit_quality_model, grade_columns

CLASHES = "grade int, other string, removed_lines int, size int, key int, row int, id int"
DOCS = f"doc_id bigint, text string, {CLASHES}"


def _sentences(seed, n):
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeinrstlo", k=pick.randint(2, 8))) for _ in range(500)]
    return [" ".join(pick.choices(words, k=12)).capitalize() + "." for _ in range(n)]


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame([(*r, 1, "o", 2, 3, 4, 5, 6) for r in rows], DOCS)


@pytest.fixture
def folder(spark, tmp_path, table):
    def write(rows, labels=((0, 1, 0), (1, 0, 0))):
        table(rows).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_stage_functions_keep_columns_and_rows(spark, table):
    """Near copies leave nothing, repeated rows stay once, and another text with a taken id stays."""
    text = _sentences(1, 30)
    near = list(text)
    near[15] = near[15].replace(" ", " other ", 1)
    unique, last = " ".join(_sentences(2, 20)), " ".join(_sentences(3, 20))
    passage = " ".join(text[5:12])
    rows = [(1, " ".join(text)), (2, " ".join(near)), (2, unique), (3, last), (3, last), (4, None), (5, ""),
            (6, " ".join(_sentences(4, 20)) + " " + passage)]
    cut = corpus_pipeline.cut_repeated_passages(spark, table(rows), "")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, cut, "")
    assert kept.schema.names == table([]).schema.names
    found = {(r.doc_id, r.text) for r in kept.collect()}
    assert kept.count() == 6
    assert {(1, " ".join(text)), (2, unique), (3, last), (4, None), (5, "")} < found
    assert all(passage not in (t or "") for i, t in found if i == 6)


def test_whole_run(spark, folder):
    rows = [(i, " ".join(_sentences(i, 5))) for i in range(12)] + [(12, None)]
    packed = corpus_pipeline.run(spark, folder(rows, labels=((100, 1, 0),)))
    assert {r.doc_id for r in packed.collect()} == set(range(13))


def test_empty_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0


def test_no_rated_document(spark, table):
    ratings = spark.createDataFrame([], "doc_id bigint, grade int")
    empty = table([])
    assert empty.select(grade_columns(empty, fit_quality_model(empty, ratings))).count() == 0
    docs = table([(1, "Some text.")])
    unrated = spark.createDataFrame([(5, 0), (6, 2), (7, 2), (8, 1)], "doc_id bigint, grade int")
    grades = docs.select(grade_columns(docs, fit_quality_model(docs, unrated)).alias("g")).select("g.*").first()
    assert grades.expected_grade == pytest.approx(1.25) and grades.top_probability == pytest.approx(0.5)


def test_texts_that_share_an_id_are_told_apart(spark, table):
    """A passage at the same place of two texts with one id, or without one, stays in one of them."""
    passage = " ".join(_sentences(9, 8))
    for doc_id in (7, None):
        texts = [passage + " " + " ".join(_sentences(seed, 10)) for seed in (10, 11)]
        found = remove_repeated_lines(table([(doc_id, t) for t in texts]).repartition(2)).collect()
        assert sum(passage in r.text for r in found) == 1
