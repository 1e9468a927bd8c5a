"""Text encoding with the ``tokenizers`` library, using a per-word cache where that produces identical ids."""

import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# About 35 MB. Frequent words tend to appear first, so a full cache stops growing instead of evicting entries.
MAX_MEMO_WORDS = 1_000_000

# Most words are "plain": Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = '!"#$%&()*+,-./:;=?@'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_MARKS)}]*)")
_NOTHING = pa.scalar(b"", pa.large_binary())


class Encoder:
    """Encodes texts as token ids packed as ``dtype``, without adding special tokens.

    Enable ``by_word`` only for tokenizers that discard whitespace and never produce tokens spanning it. A text's ids
    are then the concatenation of its words' ids, and most words are served from the ``memo`` cache.
    """

    def __init__(self, definition: str, dtype: str, by_word: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        self.by_word = by_word
        self.memo = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if not self.by_word:
            return [self._ids(text.decode(errors="replace")) for text in texts]
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        words = word_lists.flatten().dictionary_encode()
        packed = self._look_up(words.dictionary.view(pa.large_binary()))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, packed.take(words.indices)),
            _NOTHING,
        )
        return joined.to_pylist()

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        """Look up each word's packed ids in the cache, falling back to the tokenizer on a miss."""
        indices = pc.index_in(self.memo["word"], distinct)
        hits = self.memo["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct)), hit_indices)
        new_words = distinct.take(miss_indices)
        encoded = (
            self._word_ids(word.decode(errors="replace"))
            for word in new_words.to_numpy(zero_copy_only=False)
        )
        new_ids = pa.array(encoded, pa.large_binary(), size=len(new_words))
        if len(new_words) and (free_slots := MAX_MEMO_WORDS - len(self.memo)):
            self.memo = pa.concat_tables(
                [self.memo, pa.table({"word": new_words, "ids": new_ids})[:free_slots]]
            )
        return pa.concat_arrays([*hits.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    @cached_property
    def _word_ids(self) -> Callable[[str], bytes]:
        """A word encoder that passes plain words directly to the tokenizer's model, which is three times as fast.

        This fast path requires a tokenizer that normalizes letters independently and splits them from punctuation,
        so it is first validated against every letter, punctuation mark and added token.
        """
        tokenizer = self.tokenizer
        encode_suffix = lru_cache(2**12)(self._ids)
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return self._ids
        pre_tokens = map(
            tokenizer.pre_tokenizer.pre_tokenize_str,
            map(tokenizer.normalizer.normalize_str, _LETTERS),
        )
        char_map = {
            ord(letter): "".join(piece for piece, _ in pieces)
            for letter, pieces in zip(_LETTERS, pre_tokens)
        }
        vocab_ids = np.arange(max(tokenizer.get_vocab().values()) + 1).astype(
            self.dtype
        )
        tokenize = tokenizer.model.tokenize
        packed = vocab_ids.view(f"V{vocab_ids.itemsize}").tolist()

        def encode_fast(word: str) -> bytes:
            if not (match := _PLAIN_WORD.fullmatch(word)):
                return self._ids(word)
            return b"".join(
                [packed[token.id] for token in tokenize(match[1].translate(char_map))]
            ) + encode_suffix(match[2])

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        test_words = [
            _LETTERS + _MARKS,
            *_LETTERS,
            *(f"aWord{mark}" for mark in _MARKS),
            *added_tokens,
        ]
        return (
            encode_fast
            if all(encode_fast(word) == self._ids(word) for word in test_words)
            else self._ids
        )

    def _ids(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.dtype).tobytes()
