"""Small synthetic test corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "an be ca do er fi gu ha in jo ké lu mo nä or pi ra st th un".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not words or "." in words[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).rstrip(" ,.\n") + "."


EDGE_CASE_ROWS: list[tuple[int | None, str | None]] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_prose(5, 60)),
    (5, generate_prose(5, 60)),
    (6, generate_prose(5, 60)),
    (None, generate_prose(7, 40)),
    (None, None),
    (
        -8,
        "İstanbul ΣΟΦΟΣ é ß x\u0085y\x00z 日本語 😀 it's 'LL 12½ <|endoftext|> ##\n\n##\n##",
    ),
    (2**62, generate_prose(9, 200_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with at most `parts` partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(parts)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some whose names need quoting or are likely to collide."""
    extra_columns = [*names, "_0", "with.dot", "rank"]
    return df.select("*", *(lit(f"extra {name}").alias(name) for name in extra_columns))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row over the given columns (all columns by default)."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())
