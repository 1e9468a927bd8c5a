"""Convert a table of documents into shuffled token files for training.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` is the directory
containing the ``documents`` and ``benchmark`` tables. All stages but the last preserve their input columns, including
extra ones, and empty input produces empty output.
Run it as ``spark-submit corpus_pipeline.py --data tables/ --output ids/``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.jaccard_join import drop_near_duplicates
from tillworks.llm.language import LanguageIdentifier
from tillworks.llm.mixing import mix_sources, repetition_rates
from tillworks.llm.queries import (
    read_corpus_table,
    read_repartitioned_documents,
    token_audit,
)
from tillworks.llm.sampling import held_out
from tillworks.session import get_or_create_session
from tillworks.sources import storage
from tillworks.sources.workspace import new_staging_path, stage, staging


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are not confidently identified as one of the languages in ``lang``.

    Null and empty texts are dropped. Documents with a null ``lang`` are excluded from training but still classified.
    """
    return LanguageIdentifier.fit(docs.filter(~held_out())).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Rows with no words or a null id are always kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources by upsampling and downsampling, then shuffle. Copies of a document keep its id.

    Documents with a null ``source`` are treated as one source, and duplicate rows get the same number of copies.
    """
    return mix_sources(docs, repetition_rates(docs), describe_copies=False)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids, preserving the shuffled order, and return each row's offset. Null text yields only the EOS id."""
    return token_audit(docs, folder, sort=False)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read.

    The token files and their ``documents`` index are written to ``folder``, by default a new path in the shared directory.
    """
    *transforms, (_, write_fn) = STAGES
    docs = read_repartitioned_documents(spark, sf_dir)
    folder = folder or new_staging_path(spark, "token-ids")
    with staging(spark, "pipeline") as materialize:
        for _, transform in transforms:
            docs = materialize(transform(spark, docs, sf_dir))
        return stage(
            write_fn(spark, docs, sf_dir, folder),
            storage.join_path(folder, "documents"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into shuffled token files for training."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a folder for the token files that does not exist yet",
    )
    options = parser.parse_args()
    run(get_or_create_session(), options.data, options.output)
