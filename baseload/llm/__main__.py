"""Run one corpus query on a folder of input tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from baseload.llm import queries
from baseload.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.page_languages,
        queries.quality_verdicts,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.pii_surrogates,
        queries.token_counts,
        queries.token_files,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m baseload.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of the names below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="a folder with a <name>.parquet per table"
    )
    parser.add_argument("--output", required=True, help="a new location for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
