"""The operators of this package over a folder of Parquet tables.

Each query is a function of ``(spark, data_dir)``. It reads whole tables, runs
one operator with production parameters, and reports what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.language_model import score_texts
from ridelens.llm.line_windows import remove_repeated_lines
from ridelens.llm.ordinal_quality import fit_quality_model, grade_columns
from ridelens.llm.packing import pack_documents
from ridelens.llm.relative_parsing import remove_repeated_passages
from ridelens.llm.sentence_pieces import decode_pieces, encode_pieces
from ridelens.llm.similarity_join import similar_documents
from ridelens.llm.token_store import read_token_store, write_token_store
from ridelens.llm.vector_search import top_products
from ridelens.llm.warc import read_records, write_archives
from ridelens.session import fresh_location

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def training_grades(labels: DataFrame) -> DataFrame:
    """Ratings from labels: 0 for toxic documents, 1 for other poor ones, 2 for good ones; null if unlabelled."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def _ids_crc32(ids: str = "ids") -> F.Column:
    return F.crc32(F.col(ids)).alias("ids_crc32")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as the binary shards give them back: position, number and checksum."""
    docs = _table(spark, data_dir, "documents")
    manifest = write_token_store(docs, fresh_location(spark, "token_store"), tokenizer_file(WORD_TOKENIZER), end_id=2)
    found = read_token_store(manifest, docs)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), _ids_crc32())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of at most 2048 tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", _ids_crc32(), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and the number of lines removed."""
    found = remove_repeated_lines(_table(spark, data_dir, "documents"), report="removed_lines")
    return found.select("doc_id", "removed_lines", "text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of 5-word shingles and the smallest document that similarities of 0.8 lead to."""
    return similar_documents(_table(spark, data_dir, "documents"), size=5, percent=80)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its web-archive record gives it back: payload size and digest, and what a revisit refers to."""
    index = write_archives(_table(spark, data_dir, "pages"), fresh_location(spark, "web_archive"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade (0 to 2) and the probability that it is good and not toxic."""
    docs = _table(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_grades(_table(spark, data_dir, "labels")))
    return docs.select("doc_id", grade_columns(docs, model).alias("grade")).select("doc_id", "grade.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product with every hundredth vector, exactly."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10, scale=1024)


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model that learns from nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).cast("binary")) % 10 == 0
    return score_texts(_table(spark, data_dir, "documents"), held_out)


def decoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of SentencePiece ids, their checksum, and the checksum of the text they decode to."""
    model = tokenizer_file(PIECE_MODEL)
    found = decode_pieces(encode_pieces(_table(spark, data_dir, "documents"), model), model)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_pieces"), _ids_crc32(),
                        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def documents_without_shared_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, how many lie in 13-word windows of earlier ones, and a digest of the others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = remove_repeated_passages(docs, size=13, report="words")
    white = r"[\x20\x09-\x0D]+"
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), f"^{white}|{white}$", "")
    return found.select("doc_id", "words.*", F.sha2(F.regexp_replace(kept, white, " ").cast("binary"), 256).alias("kept_sha256"))
