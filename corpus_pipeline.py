"""Prepare a document collection for training: one pass from raw documents to token ids.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read again for the next stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm.language_id import UNDETERMINED, fit_languages, predicted_language
from leavewise.llm.mixing import document_copies
from leavewise.llm.near_duplicates import near_duplicate_components
from leavewise.llm.pieces import encode_pieces
from leavewise.llm.queries import PIECE_MODEL, tokenizer_file
from leavewise.llm.repeats import remove_repeats
from leavewise.operators.storage import written


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and note the language of those that lack one.

    If no document has a language to learn from, ``lang`` stays null.
    """
    found = "_".join(["found", *docs.columns])  # a name that no column has
    known = docs.withColumn(found, predicted_language(spark, fit_languages(docs))["lang_pred"])
    known = known.where(~F.col(found).eqNullSafe(UNDETERMINED))
    return known.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or 400 bytes that occur more than once; a document of which nothing is left goes."""
    kept = remove_repeats(docs, as_text=True, words=50).where("length(trim(kept)) > 0 or n_bytes = 0")
    kept = kept.select("doc_id", F.col("kept").alias("text"))
    rest = docs.drop("text").join(kept, "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that the words of each source add up to its target."""
    times = document_copies(docs).select("doc_id", F.explode(F.expr("array_repeat(1, copies)")).alias("copy")).select("doc_id")
    return docs.join(times, "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, the end of each piece among the text's bytes, and the text that the ids decode to."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL), decoded=True)


STAGES = [
    ("language id", identify),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeats),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
