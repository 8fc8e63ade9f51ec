"""Encode text as token IDs with ``tokenizers``, using a per-word cache to avoid repeated work."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanloom.llm.arrays import to_list_array, expand_codes
from loanloom.llm.texts import EncodedWords, flatten_bytes

REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256

# Per-word encoding is only enabled if it matches full-text encoding on this sample.
PROBE_TEXT = "Two  words,\tit's 12.5%!\n\nCafé (a-b) x_y$ e.g. " + "a".join(
    string.punctuation
)


class TokenEncoder:
    """Produce the same IDs as ``Tokenizer.encode`` without adding special tokens.

    A tokenizer that discards whitespace and uses an end-of-word suffix encodes words independently
    of context, so each word is encoded once and cached. Other tokenizers fall back to encoding full
    texts. Use one instance per task.
    """

    def __init__(self, tokenizer_json: str) -> None:
        """Initialize the encoder from the contents of a tokenizer JSON file."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix or ())]
        ] = True

        added_token_chars = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = np.isin(
            range(256),
            [ord(c) for c in string.punctuation if c not in added_token_chars],
        )
        self._is_letter = np.isin(range(256), list(string.ascii_letters.encode()))
        self._forget()
        probe = pa.array([PROBE_TEXT])
        self._by_word = bool(suffix) and self._word_by_word(probe) == self._whole(probe)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._word_by_word(texts) if self._by_word else self._whole(texts)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._encode, texts.to_pylist()), self._ids.type)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        words = EncodedWords.of(self._detach_marks(texts))
        # Build the hash table from the chunk's words (the smaller side) and probe it with the cache.
        chunk_indices = (
            pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.asarray(pc.utf8_is_alpha(words.distinct.take(misses)))
        for indices, encode in (
            (misses[is_alpha], self._plain_words),
            (misses[~is_alpha], self._whole),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            new_words = words.distinct.take(indices)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, encode(new_words)])
        return expand_codes(self._ids.take(cache_indices), words.codes, words.offsets)

    def _plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, splitting on end-of-word tokens if there is exactly one per word."""
        encoded_batches = [self._ids[:0]]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            ids = np.array(
                self._encode(" ".join(batch.to_numpy(zero_copy_only=False))), np.int32
            )
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            can_split = len(word_ends) == len(batch)
            encoded_batches.append(
                to_list_array(ids, np.append(0, word_ends))
                if can_split
                else self._whole(batch)
            )
        return pa.concat_arrays(encoded_batches)

    def _detach_marks(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and following punctuation to reduce the distinct word count."""
        data, offsets = flatten_bytes(texts)
        punct_positions = np.flatnonzero(self._is_mark[data[1:]]) + 1
        split_positions = punct_positions[self._is_letter[data[punct_positions - 1]]]
        new_offsets = (offsets + np.searchsorted(split_positions, offsets)).astype(
            np.int32
        )
        buffers = pa.py_buffer(new_offsets), pa.py_buffer(
            np.insert(data, split_positions, ord(" "))
        )
        return pa.StringArray.from_buffers(len(texts), *buffers)
