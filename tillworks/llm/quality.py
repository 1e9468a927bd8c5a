"""Document quality classifier based on attention-based multiple-instance learning.

Labels apply to whole documents, but quality problems are often confined to one part. Each text is therefore treated as
a bag of passages: every passage is encoded, gated attention learns their weights, and the pooled embedding is scored.

A null or empty text is treated as one empty passage and scored normally. Scores depend only on the text, so a null or
duplicate ``doc_id`` has no effect. Labels other than 0 and 1 are ignored, and conflicting labels for a document resolve
to the minimum. With no labelled documents, every score is 0.5. Texts are never truncated. Other columns are ignored
regardless of name, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit
from xxhash import xxh3_64_intdigest

from tillworks.llm.attention import GatedAttention
from tillworks.llm.sampling import labelled_sample, uniform
from tillworks.llm.texts import map_texts, or_empty
from tillworks.sources.workspace import staging

PASSAGE_BYTES = 512
# Features are computed in chunks of this many passages to bound memory usage on long texts.
PASSAGES_PER_PART = 2_048
LONGEST_WORD = 23
WORD_BUCKETS = 64


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. A document passes if its score is at least ``threshold``."""

    network: GatedAttention | None
    threshold: float = 0.3

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = 8_000,
        max_bytes: int = 32 * 2**20,
    ) -> "QualityClassifier":
        """Train on (doc_id, quality) ``labels``, sampling at most ``max_docs`` texts and ``max_bytes`` bytes."""
        valid_labels = labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
        rand = uniform(lit("labels"), "doc_id")
        candidates = valid_labels.filter(
            rand * valid_labels.select("doc_id").distinct().count() < 2 * max_docs
        )
        selected = (
            candidates.groupBy("doc_id")
            .agg(F.min("quality").alias("label"))
            .orderBy(rand)
            .limit(max_docs)
        )
        with staging(docs.sparkSession, "labels") as materialize:
            examples = docs.select("doc_id", or_empty("text").alias("text")).join(
                broadcast(materialize(selected)), "doc_id"
            )
            sample = labelled_sample(examples, max_docs, max_bytes, per_label=False)
        bags = [np.concatenate(list(passage_features(text))) for _, text in sample]
        return cls(
            GatedAttention.fit(bags, [label for label, _ in sample]) if sample else None
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score, predicted, n_passages, top_passage, top_weight), ranking passages by attention."""
        scored = docs.select("doc_id", self._assessment().alias("found")).select(
            "doc_id", "found.*"
        )
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scored.select(
            "doc_id", "score", predicted, "n_passages", "top_passage", "top_weight"
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to documents that meet the threshold, preserving all columns."""
        return docs.filter(self._assessment()["score"] >= self.threshold)

    def _assessment(self) -> Column:
        network = self.network

        def score_text(text: bytes) -> tuple:
            if network is None:
                return 0.5, _passage_count(text), None, None
            score, attention = network.predict(passage_features(text))
            return (
                score,
                len(attention),
                int(attention.argmax()),
                float(attention.max()),
            )

        result_schema = (
            "score double, n_passages int, top_passage int, top_weight double"
        )
        return map_texts(lambda texts: map(score_text, texts), result_schema)


def passage_features(text: bytes) -> Iterator[np.ndarray]:
    """Split the full text into equal-length passages and yield their features in chunks, one row per passage."""
    n_passages = _passage_count(text)
    offsets = np.arange(n_passages + 1) * len(text) // n_passages
    for start in range(0, n_passages, PASSAGES_PER_PART):
        chunk_offsets = offsets[start : start + PASSAGES_PER_PART + 1]
        yield _compute_features(
            text[chunk_offsets[0] : chunk_offsets[-1]], np.diff(chunk_offsets)
        )


def _passage_count(text: bytes) -> int:
    return max(1, -(-len(text) // PASSAGE_BYTES))


def _compute_features(text: bytes, sizes: np.ndarray) -> np.ndarray:
    """Compute per-passage histograms of bytes, word lengths and word hashes, plus repetition and size features."""
    data = np.frombuffer(text, np.uint8)
    words = text.split()
    byte_passage_ids = np.repeat(np.arange(len(sizes)), sizes)
    boundaries = np.flatnonzero(
        np.diff((data != 32) & ((data < 9) | (data > 13)), prepend=False, append=False)
    )
    word_passage_ids = byte_passage_ids[boundaries[::2]]
    word_lengths = boundaries[1::2] - boundaries[::2]
    hashes = (
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        >> np.uint64(32)
    ).view(np.int64)
    n_words = np.bincount(word_passage_ids, minlength=len(sizes))

    def sqrt_histogram(
        passage_ids: np.ndarray, values: np.ndarray, bins: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * bins + values, minlength=len(sizes) * bins
        ).reshape(-1, bins)
        return np.sqrt(counts / np.maximum(totals, 1)[:, None])

    passage_word_keys = word_passage_ids << 32 | hashes
    features = [
        sqrt_histogram(byte_passage_ids, data, 256, sizes),
        sqrt_histogram(
            word_passage_ids,
            np.minimum(word_lengths, LONGEST_WORD),
            LONGEST_WORD + 1,
            n_words,
        ),
        sqrt_histogram(word_passage_ids, hashes % WORD_BUCKETS, WORD_BUCKETS, n_words),
        sqrt_histogram(
            word_passage_ids, np.diff(passage_word_keys, prepend=-1) == 0, 2, n_words
        ),
        sqrt_histogram(
            word_passage_ids,
            np.diff(np.sort(passage_word_keys), prepend=-1) == 0,
            2,
            n_words,
        ),
        np.log1p(n_words)[:, None],
    ]
    return np.concatenate(features, axis=1, dtype=np.float32)
