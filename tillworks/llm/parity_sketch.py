"""Parity sketches of shingle sets: the executor-side part of the Jaccard similarity join.

Conceptually, a sketch has one bit per 64-bit hash value, and each shingle flips the bit for its hash. It is used in
two ways. Neither can overestimate the symmetric difference of two sets, so neither produces false negatives:

* Candidate generation: the sketch is split into equal blocks, each XOR-reduced to one word. Two sets differ in no more
  blocks than shingles, so by the pigeonhole principle similar sets have identical blocks, which serve as join keys.
* Filtering: the sketch is XOR-folded to a few bits per shingle. The Hamming distance between two folded sketches
  prunes most pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

MIN_BLOCKS = 16
# At this ratio the blocks emitted as keys are rarely empty, which avoids spurious matches between empty blocks.
BLOCKS_PER_SIGNATURE_KEY = 1.6
SHINGLES_PER_SPARE_BLOCK = 16
FOLDED_BITS_PER_SHINGLE = 8

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two texts match when the Jaccard similarity of their ``words``-word shingle sets is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be from 1 to 100 percent"
            )

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a set that can match a set of ``size`` shingles."""
        return -(-size * self.percent // 100)

    def largest_partner(self, size: int) -> int:
        """Return the maximum size of a set that can match a set of ``size`` shingles."""
        return size * 100 // self.percent


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the text's sorted, distinct shingle hashes. A non-blank text under ``width`` words is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(1, len(words) - width + 1)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(words))):
        hashes *= _GOLDEN_RATIO
        hashes += word_hashes[offset : offset + n_shingles]
    hashes.sort()
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def signature_keys(
    text: bytes, similarity: Similarity
) -> tuple[int, int, int, np.ndarray]:
    """Return (set size, spare, number of keys, keys). A text shares more than ``spare`` keys with any matching text.

    A size band groups the set sizes that use the same number of blocks. A pair is joined in the band of its larger
    set, so a text emits keys for its own band and for those of any larger possible match. In each band it emits only
    its largest blocks: the maximum number that can differ, plus one, plus some spares. As in prefix filtering, shared
    blocks have the same relative order in both texts, so both emit the highest-ranked ones.
    """
    hashes = shingle_hashes(text, similarity.words)
    size = len(hashes)
    if not size:
        return 0, 0, 0, hashes.view(np.int64)
    bands = range(
        _band(size, similarity), _band(similarity.largest_partner(size), similarity) + 1
    )
    keys = np.concatenate(
        [
            _largest_block_keys(hashes, band, _signature_key_count(size, similarity))
            for band in bands
        ]
    )
    return (
        size,
        similarity.smallest_partner(size) // SHINGLES_PER_SPARE_BLOCK,
        len(keys),
        keys.view(np.int64),
    )


def _signature_key_count(size: int, similarity: Similarity) -> int:
    max_difference = similarity.largest_partner(size) - size
    return max_difference + 1 + size // SHINGLES_PER_SPARE_BLOCK


def _band(size: int, similarity: Similarity) -> int:
    """Return the size band, which is log2 of the number of blocks."""
    return (
        max(
            MIN_BLOCKS,
            int(BLOCKS_PER_SIGNATURE_KEY * _signature_key_count(size, similarity)),
        )
        - 1
    ).bit_length()


def _largest_block_keys(hashes: np.ndarray, band: int, n_keys: int) -> np.ndarray:
    """Return keys for the ``n_keys`` blocks with the most shingles, combining band, block index and parity."""
    block_sizes = np.bincount(
        (hashes >> np.uint64(64 - band)).view(np.int64), minlength=1 << band
    )
    top_blocks = np.argsort(
        -np.minimum(block_sizes, 127).astype(np.int8), kind="stable"
    )[:n_keys]
    prefix_xor = np.zeros(len(hashes) + 1, np.uint64)
    np.bitwise_xor.accumulate(hashes, out=prefix_xor[1:])
    block_ends = block_sizes.cumsum()[top_blocks]
    parity = prefix_xor[block_ends] ^ prefix_xor[block_ends - block_sizes[top_blocks]]
    return parity + (top_blocks + (1 << band)).view(np.uint64) * _GOLDEN_RATIO


class Tile:
    """A batch of a few hundred texts for pairwise comparison.

    The first ``n_probes`` texts are compared with the rest, or with each other if every text is a probe.
    """

    def __init__(self, texts: Sequence[bytes], n_probes: int, similarity: Similarity):
        self.texts = texts
        self.probes = n_probes
        self.similarity = similarity
        hashes_per_text = [shingle_hashes(text, similarity.words) for text in texts]
        self.sizes = np.array([len(hashes) for hashes in hashes_per_text])
        log_bits = max(
            6, int(FOLDED_BITS_PER_SHINGLE * self.sizes.max() - 1).bit_length()
        )
        self.sketches = np.stack(
            [_fold_hashes(hashes, log_bits) for hashes in hashes_per_text]
        )
        self._sets: dict[int, set] = {}

    def all_links(self, labels: np.ndarray) -> list[tuple[int, int]]:
        """Return the label pair for every pair of matching texts with different labels."""
        return [(labels[i], labels[j]) for i, j in self._linked(labels)]

    def spanning_links(self, labels: np.ndarray) -> list[tuple[int, int]]:
        """Return (root, label) edges, where the root is the minimum label in the connected component.

        Texts that are already connected are not compared.
        """
        roots = labels.copy()
        for i, j in self._linked(roots):
            low, high = sorted((roots[i], roots[j]))
            roots[roots == high] = low
        return sorted(
            {(root, label) for root, label in zip(roots, labels) if root != label}
        )

    def _linked(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield index pairs of matching texts with different labels. ``labels`` may be updated during iteration."""
        for i in range(self.probes):
            start = self.probes if self.probes < len(labels) else i + 1
            for j in self._candidates(
                i, start + np.flatnonzero(labels[start:] != labels[i])
            ).tolist():
                if labels[j] != labels[i] and self._verify(i, j):
                    yield i, j

    def _candidates(self, probe_idx: int, indices: np.ndarray) -> np.ndarray:
        """Return the ``indices`` that pass the Hamming distance filter against ``probe_idx``, nearest first."""
        distances = np.bitwise_count(
            self.sketches[indices] ^ self.sketches[probe_idx]
        ).sum(axis=1, dtype=np.int64)
        percent = self.similarity.percent
        is_candidate = (100 + percent) * distances <= (100 - percent) * (
            self.sizes[probe_idx] + self.sizes[indices]
        )
        return indices[is_candidate][np.argsort(distances[is_candidate], kind="stable")]

    def _verify(self, left_idx: int, right_idx: int) -> bool:
        """Return whether the exact Jaccard similarity of the two shingle sets meets the threshold."""
        left = self._shingles(left_idx)
        right = self._shingles(right_idx)
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.similarity.percent * (
            len(left) + len(right) - intersection_size
        )

    def _shingles(self, index: int) -> set:
        if index not in self._sets:
            words = self.texts[index].lower().split()
            width = min(self.similarity.words, len(words))
            self._sets[index] = set(zip(*(words[offset:] for offset in range(width))))
        return self._sets[index]


def _fold_hashes(hashes: np.ndarray, log_bits: int) -> np.ndarray:
    bit_indices = hashes >> np.uint64(64 - log_bits)
    sketch = np.zeros(1 << (log_bits - 6), np.uint64)
    np.bitwise_xor.at(
        sketch,
        (bit_indices >> np.uint64(6)).view(np.int64),
        np.uint64(1) << (bit_indices & np.uint64(63)),
    )
    return sketch
