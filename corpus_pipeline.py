"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, passing extra columns through unchanged
regardless of their names or null values. Every stage processes text of any length without
truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from baseload.llm import queries
from baseload.llm.decontamination import drop_contaminated
from baseload.llm.pii import replace_personal_data
from baseload.llm.quality import drop_low_quality
from baseload.llm.simhash import drop_near_duplicates
from baseload.llm.tasks import apply_text_step
from baseload.sources.scratch import new_scratch_location


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate.

    Null and empty texts are dropped. The filter depends only on the text, so duplicate rows get
    the same result. A text that is exactly half content is kept.
    """
    return drop_low_quality(docs, queries.build_line_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact and near duplicates.

    Null and empty texts form one group. Null IDs sort last, ties are broken by text hash, and
    identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. The filter depends only on the text, so duplicate rows get the
    same result.
    """
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` if present.

    No rows are dropped. Null and empty texts are unchanged, and duplicates get the same output.
    """
    key = queries.get_surrogate_key(spark)
    pseudonymized_df = apply_text_step(docs, lambda df: replace_personal_data(df, key))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token IDs a position in a training sequence.

    A null or empty text yields only the EOS token. Duplicate rows are all packed, and chunks of
    equal length are ordered by ID and start offset.
    """
    return queries.build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `sf_dir`, materializing each as Parquet in the shared scratch directory."""
    location = new_scratch_location(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{location}/{name}")
        docs = spark.read.parquet(f"{location}/{name}")
    return docs
