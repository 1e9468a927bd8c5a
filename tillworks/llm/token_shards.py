"""Write and read a corpus as token ids in plane-shuffled files (see :mod:`.plane_format`).

The output folder contains ``shards/`` and a Parquet ``manifest`` table of (file, start, n_docs, n_tokens). Each task
attempt writes to unique file names, and Spark commits the manifest rows of only one attempt, so orphaned files from
failed or duplicate attempts are never read.

A null or empty text is encoded as just the end-of-document id. Rows are never truncated or deduplicated. Rows with a
null ``doc_id`` sort last, and ties are broken by text. Other columns are ignored. Empty input gives an empty manifest.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillworks.llm.plane_format import Layout, PlaneReader, PlaneWriter
from tillworks.llm.texts import SMALL_BATCH_CONF, or_empty, shuffle_partitions
from tillworks.llm.tokenizing import Encoder
from tillworks.session import session_defaults
from tillworks.sources import storage

IDS_PER_SHARD = 2**28
TEXT_BYTES_PER_STEP = 2**22
IDS_PER_BATCH = 2**22


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eod_id: int,
    *,
    sort: bool = True,
    by_word: bool = False,
    block_ids: int = 2**16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each full text, append ``eod_id``, and write the ids to a folder with no existing manifest.

    With ``sort``, documents are written in ascending ``doc_id`` order. Otherwise input order is preserved, which
    avoids a shuffle and suits a corpus that is already randomized. ``by_word`` is several times faster, but is only
    correct for tokenizers that discard whitespace and never produce tokens spanning it.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eod_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = Layout(block_ids, 2 if max_token_id < 2**16 else 4, plane_bits)
    eod_bytes = np.array(eod_id, layout.dtype).tobytes()
    shards_uri = _shard_folder(spark, folder)
    storage.make_folder(spark, storage.join_path(folder, "shards"))
    # Python workers cache broadcast values across tasks, so each worker builds the encoder only once.
    worker_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk in chain.from_iterable(map(_slice_batch, batches)):
            state = worker_state.value
            if "encoder" not in state:
                state["encoder"] = Encoder(state["definition"], layout.dtype, by_word)
            encoded = state["encoder"].encode(chunk["text"].to_pylist())
            yield from zip(
                chunk["doc_id"].to_pylist(), (ids + eod_bytes for ids in encoded)
            )

    df = docs.select(
        col("doc_id").cast("long"), or_empty("text").cast("binary").alias("text")
    )
    if sort:
        order = asc_nulls_last("doc_id")
        df = df.repartitionByRange(
            shuffle_partitions(spark), order
        ).sortWithinPartitions(order, "text")
    files = df.mapInArrow(
        lambda batches: _write_files(encode_batches(batches), shards_uri, layout),
        "file string, n_docs long, n_tokens long",
    )
    # The unpartitioned window handles only one row per file, and file names sort in document order.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest = files.select("file", start.alias("start"), "n_docs", "n_tokens")
    with session_defaults(spark, SMALL_BATCH_CONF):
        manifest.write.parquet(storage.join_path(folder, "manifest"))


def read_token_shards(
    spark: SparkSession,
    folder: str,
    column: str = "ids array<long>",
    derive: Callable = np.asarray,
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for each document, where ``start`` is its token offset in the corpus.

    To avoid loading the ids into Spark, pass another final ``column`` and a ``derive`` function to compute it from them.
    """
    schema = StructType.fromDDL(f"doc_id long, start long, n_tokens long, {column}")
    row_type = pa.struct(to_arrow_schema(schema))
    shards_uri = _shard_folder(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(shards_uri)
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                reader, rows, flushed_offset = PlaneReader(file), [], 0
                for doc_id, start, ids in reader.documents():
                    rows.append((doc_id, shard["start"] + start, len(ids), derive(ids)))
                    if start + len(ids) >= min(
                        flushed_offset + IDS_PER_BATCH, reader.n_ids
                    ):
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, flushed_offset = [], start + len(ids)

    manifest = spark.read.parquet(storage.join_path(folder, "manifest"))
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, schema
    )


def _shard_folder(spark: SparkSession, folder: str) -> str:
    """Return the shard folder as a URI that Arrow filesystems accept."""
    fs, path = storage.resolve_path(spark, storage.join_path(folder, "shards"))
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slice the batch into chunks of about ``TEXT_BYTES_PER_STEP``, as split words use far more memory than text."""
    lengths = pc.binary_length(batch["text"]).to_numpy()
    chunk_ids = (lengths.cumsum() - lengths) // TEXT_BYTES_PER_STEP
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, sizes)


def _write_files(
    documents: Iterator[tuple], shards_uri: str, layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Write a task's documents to as many shard files as needed, yielding one manifest row per file."""
    fs, path = FileSystem.from_uri(shards_uri)
    for shard_index, first_doc in enumerate(documents):
        name = f"{TaskContext.get().partitionId():09d}-{shard_index:06d}-{uuid.uuid4().hex}.ids"
        with fs.open_output_stream(f"{path}/{name}") as file:
            writer = PlaneWriter(file, layout)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(doc_id, ids)
                if writer.n_ids >= IDS_PER_SHARD:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [name],
                "n_docs": [len(writer.documents)],
                "n_tokens": [writer.n_ids],
            }
        )
