"""Exact round-trip tests of token shards against the tokenizer. All texts except the samples are synthetic."""

import io
import json
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    random_text,
    collect_sorted,
    with_colliding_columns,
)
from tillworks.llm import queries, token_shards, tokenizing
from tillworks.llm.plane_format import Layout, PlaneReader, PlaneWriter
from tillworks.llm.token_shards import read_token_shards, write_token_shards
from tillworks.llm.tokenizing import Encoder

EDGE_CASE_FRAGMENTS = [
    *"aZΣς9'.^ \n\x0b\x1c\x85\xa0́ İ\0\U0001f600",
    "'s",
    "<|endoftext|>",
    "é",
    "word",
    *"Éßµ!&",
]


def stored(spark, output_dir):
    return [
        row[1:]
        for row in collect_sorted(
            read_token_shards(spark, output_dir), "start", "doc_id", "ids"
        )
    ]


def test_sample_shards_match_reference_tokenizer(
    spark, sample_dir, sample, word_tokenizer
):
    expected = brute_force.token_audit(sample("documents", "text"), word_tokenizer)
    assert collect_sorted(queries.token_files(spark, sample_dir)) == expected


@pytest.mark.parametrize("memo_words", [0, 1_000])
def test_per_word_encoding_matches_full_text_encoding(
    word_tokenizer, monkeypatch, memo_words
):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_WORDS", memo_words)
    tokenizer_json = Path(word_tokenizer).read_text()
    word_encoder = Encoder(tokenizer_json, "<u2", by_word=True)
    text_encoder = Encoder(tokenizer_json, "<u2")

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
                lambda parts: "".join(parts).encode()
            ),
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        assert word_encoder.encode(texts) == text_encoder.encode(texts)

    assert_encodings_match()
    assert len(word_encoder.memo) <= memo_words


def test_per_word_encoding_does_not_split_punctuation_with_whitespace_pre_tokenizer(
    word_tokenizer,
):
    tokenizer_config = json.loads(Path(word_tokenizer).read_text()) | {
        "pre_tokenizer": {"type": "WhitespaceSplit"}
    }
    word_encoder, text_encoder = (
        Encoder(json.dumps(tokenizer_config), "<u2", by_word)
        for by_word in (True, False)
    )
    assert word_encoder.encode([b"Well, well."]) == text_encoder.encode(
        [b"Well, well."]
    )


@pytest.mark.parametrize(
    "layout", [Layout(7, 2, 8), Layout(7, 2, 1), Layout(16, 4, 8), Layout(100, 4, 1)]
)
def test_plane_reader_reads_arbitrary_token_ranges(layout):
    token_ids = (
        np.random.default_rng(0)
        .integers(0, 256**layout.id_bytes, 112)
        .astype(layout.dtype)
    )
    writer = PlaneWriter(buffer := io.BytesIO(), layout)
    for doc_id, doc_tokens in zip([0, None, -(2**63)], np.split(token_ids, [1, 70])):
        writer.add(doc_id, doc_tokens.tobytes())
    writer.finish()

    reader = PlaneReader(buffer)
    doc_spans = [
        (doc_id, start, len(doc_tokens))
        for doc_id, start, doc_tokens in reader.documents()
    ]
    assert doc_spans == [(0, 0, 1), (None, 1, 69), (-(2**63), 70, 42)]
    for start, stop in [(0, 112), (111, 112), (6, 8), (14, 21)]:
        assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()
    with pytest.raises(ValueError, match="Not a finished file"):
        PlaneReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_edge_case_rows_round_trip_across_shards_ignoring_orphan_files(
    spark, tmp_path, monkeypatch, word_tokenizer
):
    monkeypatch.setattr(token_shards, "IDS_PER_SHARD", 3)
    rows = [
        (-5, None),
        (1, ""),
        (2, "a b c"),
        (2, "a b c"),
        (2, "b"),
        (3, random_text(50_000, 1)),
        (None, "x" * 9_000),
    ]
    output_dir = tmp_path / "my ids"
    write_token_shards(
        with_colliding_columns(documents(spark, rows[::-1])),
        output_dir,
        word_tokenizer,
        1,
        by_word=True,
    )
    (output_dir / "shards" / "000000000-000000-lost.ids").write_bytes(b"half a file")
    expected_ids = brute_force.token_ids([text for _, text in rows], word_tokenizer)
    assert stored(spark, output_dir) == [
        (doc_id, doc_tokens) for (doc_id, _), doc_tokens in zip(rows, expected_ids)
    ]


def test_round_trip_preserves_input_order_with_bit_planes_and_wide_ids(spark, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {9: "Two  spaces\n", 1: "Crème", 5: " kept"}
    write_token_shards(
        documents(spark, texts),
        tmp_path,
        tokenizer_path,
        70_000,
        sort=False,
        block_ids=4,
        plane_bits=1,
    )
    assert stored(spark, tmp_path) == list(
        zip(texts, brute_force.token_ids(texts.values(), tokenizer_path, 70_000))
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert queries.token_audit(documents(spark, []), str(tmp_path)).count() == 0
    assert not list((tmp_path / "shards").iterdir())
