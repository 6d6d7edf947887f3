"""Predefined corpus queries that run each operator with production parameters on Parquet tables."""

from __future__ import annotations

import logging
import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from baseload.llm.crf import LinearChainCRF
from baseload.llm.decontamination import find_contamination
from baseload.llm.language import identify_languages, train_text_model
from baseload.llm.main_text import extract_main_text
from baseload.llm.packing import pack_documents
from baseload.llm.pii import replace_personal_data
from baseload.llm.quality import assess_quality, train_line_model
from baseload.llm.simhash import group_near_duplicates
from baseload.llm.suffix_dedup import remove_duplicate_substrings
from baseload.llm.token_counts import count_tokens
from baseload.llm.token_files import read_token_files, write_token_files
from baseload.parameters import ParameterError
from baseload.sources.scratch import new_scratch_location
from baseload.sources.tables import input_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 1024
SURROGATE_KEY_SETTING = "spark.baseload.surrogates.secret"
INSECURE_DEFAULT_KEY = "public key for trial runs"

# Unoptimized DuckDB reference query for `benchmark_contamination`.
CONTAMINATION_SQL = (files(__package__) / "benchmark_contamination.sql").read_text()

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` Parquet table from `sf_dir`."""
    return spark.read.parquet(input_path(sf_dir, name))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer definition. `directory` defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ParameterError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's PII surrogate secret, or warn and fall back to an insecure default."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anybody can undo the surrogates", SURROGATE_KEY_SETTING
        )
    return (key or INSECURE_DEFAULT_KEY).encode()


def build_line_model(spark: SparkSession, sf_dir: str) -> LinearChainCRF:
    """Train the line model on the labelled documents in `sf_dir`."""
    return train_line_model(
        _read_texts(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        _read_texts(spark, sf_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages and summarize the matched items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(_read_texts(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    location = new_scratch_location(spark, "token-files")
    write_token_files(
        _read_texts(spark, sf_dir), get_tokenizer_path(TRAINING_TOKENIZER), location
    )
    tokens_df = read_token_files(spark, location)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_training_pieces(_read_texts(spark, sf_dir)).drop("ids")


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token ids and their checksum."""
    packed_df = pack_documents(
        documents, get_tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_TOKENS
    )
    chunk_columns = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return packed_df.select(*chunk_columns, "sequence_id", "offset", "ids")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each web page's language with a model trained on the documents' language labels."""
    model = train_text_model(read_corpus_table(spark, sf_dir, "documents"))
    return identify_languages(read_corpus_table(spark, sf_dir, "pages"), model)


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    pseudonymized_df = replace_personal_data(
        _read_texts(spark, sf_dir), get_surrogate_key(spark)
    )
    return pseudonymized_df.withColumn("n_replaced", size("surrogates").cast("long"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(_read_texts(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing passages that occur in earlier documents."""
    return remove_duplicate_substrings(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    quality_df = assess_quality(
        _read_texts(spark, sf_dir), build_line_model(spark, sf_dir)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
