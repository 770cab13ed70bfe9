"""The corpus operators applied to whole stored tables.

Each function takes (spark, tables_dir) and returns digests of its operator's output:
checksums and span lists instead of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import hmm
from vitrine.llm.chat import maximal_conversations
from vitrine.llm.decontaminate import benchmark_passages
from vitrine.llm.language import identify_languages, language_profiles
from vitrine.llm.neardup import near_duplicates
from vitrine.llm.packing import pack_documents
from vitrine.llm.pii import KINDS, find_personal_data, train_span_classifier
from vitrine.llm.quality import clean_by_lines
from vitrine.llm.substrings import remove_repeats
from vitrine.llm.tokenfiles import read_token_files, write_token_files
from vitrine.llm.tokens import tokenizer_file
from vitrine.llm.urls import judge_urls
from vitrine.storage import scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
#: Crawl rules that come before any learned verdict: (rule, verdict).
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold by the checksum of its id, the same for every copy of the table."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; ``kept`` marks the one to train on."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is under a model that learns from six of seven folds."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return hmm.score(docs, hmm.train(docs.where(~held_out)), ["doc_id", held_out.alias("held_out")])


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the number of edits."""
    return benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest logged state of every conversation, rendered for training."""
    return maximal_conversations(table(spark, tables_dir, "conversations"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by fixed rules or by what is known of pages like it."""
    labels = table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    return judge_urls(table(spark, tables_dir, "pages"), labels, RULES)


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it stays after its bad lines are gone."""
    return clean_by_lines(table(spark, tables_dir, "documents"), keep=["doc_id"]).drop("clean_text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds; the third is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    profiles = language_profiles(docs.where(~held_out))
    return identify_languages(docs, profiles, ["doc_id", held_out.alias("held_out")])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train_span_classifier(docs), ["doc_id"])

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["plain"])
    return found.select("doc_id", *map(number, KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and returns what the files give back."""
    path = scratch_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that occur more than once, and a digest of the rest."""
    found = remove_repeats(table(spark, tables_dir, "documents"), ["doc_id"], length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
