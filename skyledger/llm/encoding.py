"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from collections.abc import Iterable
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.batches import lengths_to_offsets, get_string_buffers, split_words

REMEMBERED_WORDS = 1_000_000

_IDS = pa.large_list(pa.uint32())
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_BATCH = 200
_SENTENCE_TERMINATORS = ".!?"
_TRAILING_PUNCTUATION = ".,"
_PROBE_TEXT = " One two,\n thrEE\t\t4.  it's (five)., Élan... "


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a stem and trailing periods and commas. The suffix is empty unless it follows a-z."""
    data, bounds = get_string_buffers(words)
    stem_ends = (
        bounds[:-1]
        + pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
    )
    last_bytes = data[np.maximum(stem_ends - 1, bounds[:-1])]
    offsets = np.repeat(bounds, 2)[1:]
    offsets[1::2] = np.where(
        (last_bytes >= ord("a")) & (last_bytes <= ord("z")), stem_ends, bounds[1:]
    )
    return pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), pa.py_buffer(data)
    )


class Encoder:
    """Encodes texts exactly as the tokenizer does without special tokens.

    If the tokenizer drops whitespace, ignores case and adds end-of-word suffixes to words and punctuation, each
    distinct word is encoded only once, backed by a bounded cache. Broadcast the encoder so each worker reuses its
    cache across tasks. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_end = (
            getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        )
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids in order and the end offset of each text. Null texts have no tokens."""
        ids = (
            self._word_by_word(texts)
            if self.works_by_word
            else self._each(texts.fill_null("").to_pylist())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]

    @cached_property
    def works_by_word(self) -> bool:
        return bool(self._word_end) and self._word_by_word(
            pa.array([_PROBE_TEXT])
        ) == self._each([_PROBE_TEXT])

    @cached_property
    def ends_sentence(self) -> np.ndarray:
        """Boolean mask of sentence-ending tokens, indexed by token id."""
        return self._tokens_ending(
            *(terminator + self._word_end for terminator in _SENTENCE_TERMINATORS)
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        return self._tokens_ending(self._word_end)

    def _tokens_ending(self, *suffixes: str) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        matches = np.zeros(max(vocabulary.values()) + 1, bool)
        matches[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffixes)
            ]
        ] = True
        return matches

    def _each(self, texts: Iterable[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encodings)], _IDS
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words, counts = split_words(texts)
        words = words.dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary)
        parts = pc.if_else(
            pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts
        ).dictionary_encode()
        part_ids = self._recalled(parts.dictionary).take(parts.indices)
        word_ids = pa.LargeListArray.from_arrays(
            part_ids.offsets.to_numpy()[::2], part_ids.values
        ).take(words.indices)
        return pa.LargeListArray.from_arrays(
            word_ids.offsets.take(lengths_to_offsets(counts)), word_ids.values
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Encode distinct words using the cache. The input is the lookup's build side to keep the hash table small."""
        indices = np.full(len(words) + 1, -1)
        indices[pc.index_in(self._known_words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self._known_words))
        )
        cache_misses = np.flatnonzero(indices[:-1] < 0)
        new_words = words.take(cache_misses)
        new_ids = self._fresh(new_words)
        indices[cache_misses] = len(self._known_words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._known_ids, new_ids]).take(indices[:-1])

        free_slots = REMEMBERED_WORDS - len(self._known_words)
        cacheable = np.flatnonzero(
            pc.binary_length(new_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )[:free_slots]
        self._known_words = pa.concat_arrays(
            [self._known_words, new_words.take(cacheable)]
        )
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids.take(cacheable)])
        return ids

    def _fresh(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, batching alphabetic ones and splitting the result on end-of-word tokens.

        Falls back to one call per word unless each alphabetic word produces exactly one end-of-word token.
        """
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha).to_numpy(zero_copy_only=False)
        ids = self._each(map(" ".join, batched(alpha_words, _WORDS_PER_BATCH))).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(ends) != len(alpha_words):
            return self._each(words.to_pylist())
        encoded = [
            pa.LargeListArray.from_arrays(np.append(0, ends), ids),
            self._each(words.filter(~is_alpha).to_pylist()),
        ]
        return pa.concat_arrays(encoded).take(
            np.where(
                is_alpha, is_alpha.cumsum(), len(alpha_words) + (~is_alpha).cumsum()
            )
            - 1
        )
