"""Detect duplicate exports resent under a different file name, which a load would double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, xxhash64

from tillworks.operators.joins import lookup_join
from tillworks.sources.workspace import checkpoint

FINGERPRINT_SEEDS = (1, 2)


def detect_duplicate_exports(records: DataFrame) -> DataFrame:
    """Return one row per file with its copy count, the first copy by name and whether it is a later copy.

    A file's fingerprint consists of two sums of 64-bit hashes over each record's line number and content. Sums allow
    partial aggregation, so files of any size are neither sorted nor moved to a single task, and no record is shuffled.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), "line_no", "content").cast("decimal(28,0)"))
        for seed in FINGERPRINT_SEEDS
    ]
    file_fingerprints = checkpoint(
        records.groupBy("file_name").agg(
            count("*").alias("records"), concat_ws(":", *hash_sums).alias("fingerprint")
        )
    )
    copy_counts = file_fingerprints.groupBy("fingerprint").agg(
        F.min("file_name").alias("first_file"), count("*").alias("copies")
    )
    return lookup_join(
        file_fingerprints, copy_counts, "fingerprint", spread_by="file_name"
    ).select(
        "file_name",
        "records",
        "copies",
        "first_file",
        (col("file_name") != col("first_file")).alias("is_resent"),
    )
