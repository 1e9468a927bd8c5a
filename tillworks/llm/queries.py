"""Queries that run the corpus operators on a directory of tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id,
turn, role, text). For operators with large outputs, the query returns counts and checksums for auditing.
"""

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.llm import chat
from tillworks.llm.decontamination import find_contamination
from tillworks.llm.jaccard_join import near_duplicate_groups
from tillworks.llm.language import LanguageIdentifier
from tillworks.llm.line_dedup import dedup_lines
from tillworks.llm.mixing import mix_sources, repetition_rates
from tillworks.llm.multi_index import MultiIndex
from tillworks.llm.page_diff import extract_main_text
from tillworks.llm.quality import QualityClassifier
from tillworks.llm.sampling import held_out
from tillworks.llm.token_shards import read_token_shards, write_token_shards
from tillworks.sources import storage
from tillworks.sources.tables import table_path
from tillworks.sources.workspace import new_staging_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
ROW_GROUP_BYTES = 2**27
MIN_TASK_BYTES = 2**21


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table as stored."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning only if they are one small file that would be read by a single task."""
    docs = read_corpus_table(spark, data_dir)
    size_bytes = storage.file_size(spark, table_path(data_dir, "documents"))
    n_partitions = min(
        size_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(n_partitions)
        if n_partitions > 1 and size_bytes <= ROW_GROUP_BYTES
        else docs
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_repartitioned_documents(spark, data_dir))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return (
        MultiIndex(vectors)
        .search(vectors.filter(col("vec_id") % query_every == 0))
        .orderBy("query_id", "rank")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels outside the 20% holdout."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    classifier = QualityClassifier.fit(read_corpus_table(spark, data_dir), train_labels)
    return _with_fold(classifier.score(read_repartitioned_documents(spark, data_dir)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, then parse back their turns and loss text for auditing."""
    examples = chat.training_examples(turns).select(
        "conv_id",
        when(col("is_whole"), chat.parse_turns(col("text"))).alias("turns"),
        struct("n_turns", chat.trained_text().alias("text")).alias("trained"),
        length("text").alias("chars"),
    )
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join(sort_array(collect_list("trained"))["text"], "")
    return examples.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(_sha256(array_join(transcript, ""))).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        _sha256(loss_text).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("trained.text").alias("n_examples"),
    )


def token_audit(
    docs: DataFrame,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
    sort: bool = True,
) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset, token count and CRC-32."""
    spark = docs.sparkSession
    folder = folder or new_staging_path(spark, "token-ids")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(
        docs, folder, tokenizer_path, END_OF_DOCUMENT, sort=sort, by_word=True
    )
    return read_token_shards(
        spark, folder, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4"))
    )


def token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run :func:`token_audit` on all documents, writing them in ascending id order."""
    return token_audit(read_corpus_table(spark, data_dir), folder)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and summarize the matching benchmark items."""
    overlaps = find_contamination(
        read_repartitioned_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_sort(col("item_ids").cast("array<string>"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        _sha256(array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the 20% holdout."""
    identifier = LanguageIdentifier.fit(
        read_corpus_table(spark, data_dir).filter(~held_out())
    )
    return _with_fold(
        identifier.identify(read_repartitioned_documents(spark, data_dir))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a checksum of the remaining text."""
    deduplicated = dedup_lines(
        read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mixture, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir)
    return mix_sources(docs, repetition_rates(docs))


def _with_fold(df: DataFrame) -> DataFrame:
    return df.select("doc_id", held_out().alias("held_out"), *df.columns[1:])


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
