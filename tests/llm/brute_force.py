"""Brute-force Python reference implementations of the operators, not optimized for speed or memory."""

import hashlib
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

WHITE_SPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(f"[^{WHITE_SPACE}]+", (text or "").translate(_LOWER))
    return frozenset(
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def similar_pairs(
    texts: dict[int, str], width: int = 5, threshold_pct: int = 80
) -> set[tuple[int, int]]:
    shingle_sets = {doc_id: shingles(texts[doc_id], width) for doc_id in sorted(texts)}
    postings = defaultdict(list)
    pairs = set()
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                pairs.add((other_id, doc_id))
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    return pairs


def near_duplicates(
    texts: dict[int, str], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in similar_pairs(texts, width, threshold_pct):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles(texts[doc_id], width)), min(components[doc_id]))
        for doc_id in sorted(texts)
    ]


def nearest_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int = 5
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = []
    for query_id in sorted(query_ids):
        query = np.array(vectors[query_id], float)
        cosines = (matrix * query).sum(axis=1) / (
            np.sqrt((matrix**2).sum(axis=1)) * np.sqrt((query**2).sum())
        )
        top_k = [i for i in np.lexsort((ids, -cosines)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(cosines[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def chat_audit(rows: list[tuple]) -> list[tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    audit = []
    for conv_id, turns in sorted(turns_by_conv.items()):
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        audit.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(target_text),
                sha256(target_text),
            )
        )
    return audit


def token_ids(
    texts: list[str | None], tokenizer_file: str, eos_id: int = 1
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def token_audit(texts: dict[int, str], tokenizer_file: str) -> list[tuple]:
    audit, offset = [], 0
    for doc_id, ids in zip(
        sorted(texts),
        token_ids([texts[doc_id] for doc_id in sorted(texts)], tokenizer_file),
    ):
        audit.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    return audit


def contamination(texts: dict[int, str], benchmark_items: list[tuple]) -> list[tuple]:
    def split_words(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_words(text)
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[words[i : i + 13]].add(item_id)
    report, widths = [], set(map(len, ngram_index))
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if words[i : i + width] in ngram_index:
                    hit_positions.update(range(i, i + width))
                    matched_ids |= ngram_index[words[i : i + width]] - {None}
        ids_hash = sha256(",".join(sorted(map(str, matched_ids))))
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                ids_hash,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return report


def repeated_lines(texts: dict[int, str]) -> list[tuple]:
    lines_by_doc = {
        doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[line.strip(WHITE_SPACE).translate(_LOWER)].add(doc_id)

    def should_keep(doc_id, line):
        key = line.strip(WHITE_SPACE).translate(_LOWER)
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key])
        )

    deduped = {
        doc_id: [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in lines_by_doc.items()
    }
    return [
        (
            doc_id,
            len(lines),
            len(lines) - len(deduped[doc_id]),
            "\n".join(deduped[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    ]
