"""The operators of this package applied to the tables of one folder.

Every function takes ``(spark, folder)``, reads whole tables from ``<folder>/<name>.parquet``
and returns a DataFrame with one row per document, page or found neighbour. Tokenizer
files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm.language_id import document_languages
from leavewise.llm.line_rules import COUNTS, apply_line_rules
from leavewise.llm.mixing import mixed_documents
from leavewise.llm.near_duplicates import near_duplicate_components
from leavewise.llm.neighbours import nearest_neighbours
from leavewise.llm.page_text import extract_text
from leavewise.llm.pieces import piece_digests
from leavewise.llm.quality import document_quality
from leavewise.llm.repeats import repeat_digests
from leavewise.llm.token_blocks import token_file_index

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when sources are mixed to weights 5, 2, 1 and 150% of all words."""
    return mixed_documents(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    return document_languages(table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur more than once."""
    return repeat_digests(table(spark, folder, "documents"))


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return near_duplicate_components(table(spark, folder, "documents"))


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in a bit-packed token dataset, and a checksum of its ids."""
    return token_file_index(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, and its length in code points."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality."""
    return document_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, whether it passes the rules on them and on shared lines, and a digest of its text without those lines."""
    judged = apply_line_rules(table(spark, folder, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "n_notice_words", F.sha2("left", 256).alias("left_sha256"))
