"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that its predecessor kept, whole, and returns a table
with the columns of ``documents`` (the last one returns packed pieces). :func:`run` writes
every stage's result as Parquet and reads it for the next one, so a stage that fails
can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontaminate import benchmark_passages
from vitrine.llm.language import identify_languages, language_profiles
from vitrine.llm.neardup import near_duplicates
from vitrine.llm.packing import pack_documents
from vitrine.llm.pii import find_personal_data, train_span_classifier
from vitrine.llm.queries import WORD_TOKENIZER
from vitrine.llm.tokens import tokenizer_file
from vitrine.storage import scratch_dir

#: A long text with a cosine below this resembles no language: tables of signs, one word over and over.
#: A text of ``HALF_LENGTH`` characters is asked for half as much, as short texts resemble their language less.
LEAST_SCORE, HALF_LENGTH = 0.3, 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects texts in no language: null, without letters, or less like every profile than their length allows."""
    found = identify_languages(docs, language_profiles(docs), [F.struct("*").alias("document")])
    n = F.length("document.text")
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE * n / (n + HALF_LENGTH))).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops every near-duplicate but the one with the smallest id, by runs of five words.

    Rows with that id all stay; texts without words have no duplicates.
    """
    copies = near_duplicates(docs, shingle_words=5).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_holders(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, so models can't learn the answers. Empty texts stay."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind, and counts the characters anew. A null text stays null."""
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars"))).alias("document")
    masked = find_personal_data(docs, train_span_classifier(docs), [others])
    text = F.col("masked_text")
    made = masked.select("document.*", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
    return made.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_holders),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's table."""
    root = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
