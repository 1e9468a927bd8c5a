"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a zstandard raw-content dictionary of its common words, used to compress a text's distinct words.
The score is the relative size margin between the best and second-best dictionaries. Low-margin texts are rejected.

Null texts and texts with no letters are labelled ``und``, score 0 and are rejected, as are all texts if the model has
no languages. Ties resolve to the language with the most documents and are rejected. Classification depends only on
the text, so null or duplicate ``doc_id`` values have no effect. Texts are never truncated. Other columns may have any
names, and empty input produces empty output.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from tillworks.llm.sampling import labelled_sample
from tillworks.llm.texts import map_texts

UNDETERMINED = "und"

DICTIONARY_BYTES = 2**17
# Compress in independent chunks; otherwise a long text would mostly match against itself instead of the dictionary.
CHUNK_BYTES = 2**12
COMPRESSION_LEVEL = 5
MIN_MATCH_LENGTH = 4
# Very short inputs would be stored uncompressed, at the same size for every dictionary. Padding triggers compression.
PADDING = bytes(32)

_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one dictionary per language (most common first) and a minimum margin to accept a prediction."""

    dictionaries: dict[str, bytes]
    min_margin: float = 0.02

    @classmethod
    def fit(
        cls, docs: DataFrame, max_docs: int = 4_000, max_bytes: int = 16 * 2**20
    ) -> "LanguageIdentifier":
        """Train on a sample of (doc_id, text, lang) rows, capped at ``max_docs`` texts and ``max_bytes`` in total.

        Both limits are split evenly across languages, so rare languages are as well represented as common ones.
        """
        examples = docs.select("doc_id", "text", col("lang").alias("label"))
        frequencies = defaultdict(Counter)
        for language, text in labelled_sample(
            examples, max_docs, max_bytes, per_label=True
        ):
            frequencies[language].update(_distinct_words(text.decode(errors="replace")))
        languages = [language for language, words in frequencies.items() if words]
        ranked = (
            docs.filter(col("lang").isin(languages))
            .groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
        )
        return cls(
            {
                language: _build_dictionary(frequencies[language])
                for language, _ in ranked.take(len(languages))
            }
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score, accepted) for each row."""
        return docs.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Filter to documents with an accepted prediction, preserving all columns."""
        return docs.filter(self._verdict()["accepted"])

    def _verdict(self) -> Column:
        classify = partial(_classify_texts, self.dictionaries, self.min_margin)
        return map_texts(classify, "lang_pred string, score double, accepted boolean")


def _classify_texts(
    dictionaries: dict[str, bytes], min_margin: float, texts: Iterator[bytes]
) -> Iterator[tuple]:
    compressors = {
        language: _compressor(content) for language, content in dictionaries.items()
    }
    for text in (text.decode(errors="replace") for text in texts):
        if not compressors or not any(map(str.isalpha, text)):
            yield UNDETERMINED, 0.0, False
            continue
        words = b" ".join([b"", *_distinct_words(text), b""])
        chunks = [
            words[start : start + CHUNK_BYTES] + PADDING
            for start in range(0, len(words), CHUNK_BYTES)
        ]
        sizes = {
            language: sum(map(len, map(compressor.compress, chunks)))
            for language, compressor in compressors.items()
        }
        best, *others = sorted(sizes, key=sizes.get)
        margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
        yield best, margin, margin >= min_margin


def _distinct_words(text: str) -> list[bytes]:
    """Return distinct lowercase words, dropping ASCII digits and punctuation, which carry little language signal."""
    return list(dict.fromkeys(text.lower().encode().translate(_LETTERS_ONLY).split()))


def _build_dictionary(frequencies: Counter) -> bytes:
    """Build a dictionary of the top words by document frequency. The most frequent go last, where matches cost least."""
    return b" ".join([b"", *sorted(frequencies, key=frequencies.get), b""])[
        -DICTIONARY_BYTES:
    ]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        dict_size=DICTIONARY_BYTES,
        source_size=CHUNK_BYTES,
        min_match=MIN_MATCH_LENGTH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
