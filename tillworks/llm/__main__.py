"""Runs one corpus job on a directory of tables: ``python -m tillworks.llm JOB --data tables/ --output result/``."""

import argparse
from collections.abc import Sequence

from tillworks.llm import queries
from tillworks.llm.chat import training_examples
from tillworks.llm.decontamination import cut_benchmark_spans, drop_contaminated
from tillworks.llm.jaccard_join import drop_near_duplicates, similar_pairs
from tillworks.llm.line_dedup import dedup_lines
from tillworks.session import get_or_create_session
from tillworks.sources import storage

# Queries that take a SparkSession and an input directory.
QUERIES = {
    "near_duplicates": queries.near_duplicates,
    "nearest_neighbours": queries.nearest_neighbours,
    "quality_scores": queries.quality_scores,
    "page_texts": queries.page_texts,
    "contamination": queries.contamination,
    "languages": queries.languages,
    "repeated_lines": queries.repeated_lines,
    "source_mixture": queries.source_mixture,
}
# Operators and the names of their input tables.
OPERATORS = {
    "drop_near_duplicates": (drop_near_duplicates, "documents"),
    "similar_pairs": (similar_pairs, "documents"),
    "dedup_lines": (dedup_lines, "documents"),
    "drop_contaminated": (drop_contaminated, "documents", "benchmark"),
    "cut_benchmark_spans": (cut_benchmark_spans, "documents", "benchmark"),
    "training_examples": (training_examples, "conversations"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tillworks.llm",
        description="Prepare a text corpus for training.",
    )
    parser.add_argument(
        "job",
        choices=[*QUERIES, *OPERATORS, "token_files"],
        metavar="JOB",
        help="one of %(choices)s",
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="a folder for the result that does not exist yet",
    )
    options = parser.parse_args(argv)

    spark = get_or_create_session()
    data_dir = options.data
    output_dir = options.output
    if options.job in QUERIES:
        QUERIES[options.job](spark, data_dir).write.parquet(output_dir)
    elif options.job in OPERATORS:
        operator, *table_names = OPERATORS[options.job]
        operator(
            *(queries.read_corpus_table(spark, data_dir, name) for name in table_names)
        ).write.parquet(output_dir)
    else:
        queries.token_files(spark, data_dir, output_dir).write.parquet(
            storage.join_path(output_dir, "documents")
        )


if __name__ == "__main__":
    main()
