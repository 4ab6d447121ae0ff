"""Cleaning and packing of a document collection for language-model training.

``run`` applies the stages in order to the ``documents`` table of a folder:
unfit documents go, repeated passages are cut, one document of each group of
near duplicates stays, and the rest is packed into training sequences. Every
stage is written before the next one reads it. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.line_windows import remove_repeated_lines
from ridelens.llm.ordinal_quality import fit_quality_model, grade_columns
from ridelens.llm.packing import pack_documents
from ridelens.llm.queries import WORD_TOKENIZER, tokenizer_file, training_grades
from ridelens.llm.similarity_join import similar_documents
from ridelens.session import write_table

# A document goes only if the model is fairly sure that it is poor or toxic.
MIN_TOP_PROBABILITY = 0.3
# A document that keeps less of its text than this was mostly a copy; what is left are shreds without context.
MIN_SHARE_LEFT = 0.5


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are probably neither poor nor toxic, by a model of the folder's labels."""
    model = fit_quality_model(docs, training_grades(spark.read.parquet(f"{data_dir}/labels.parquet")))
    graded = docs.select(F.struct("*").alias("row"), grade_columns(docs, model).alias("grade"))
    return graded.where(F.col("grade.top_probability") >= MIN_TOP_PROBABILITY).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that lose most of their text go."""
    size = _new_name(docs, "size")
    cut = remove_repeated_lines(docs.withColumn(size, F.length("text")))
    left = F.length("text") >= MIN_SHARE_LEFT * F.col(size)
    return cut.where(F.coalesce(left, F.lit(True))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest ``doc_id`` of every group that similarities of 0.8 connect.

    Every row has a key of its own, so repeated rows count as copies, and other
    texts with the same ``doc_id`` stay.
    """
    keyed = write_table(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")),
                        spark, "keyed_documents")
    groups = similar_documents(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    members = groups.join(keyed.select("key", F.col("row.doc_id").alias("id")), F.col("doc_id") == F.col("key"))
    kept = members.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first")).select("first.key")
    return keyed.join(kept, "key", "left_semi").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 2048 tokens, with their token ids."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), end_id=1, length=2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), spark, "corpus_stage")
    return docs
