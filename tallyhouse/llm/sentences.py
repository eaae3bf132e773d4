"""Sentence segmentation and hashed word and stem features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import byte_view
from tallyhouse.llm.hashing import hash_spans
from tallyhouse.llm.words import find_runs

# Byte prefixes approximate a word's stem, so that inflections and compounds share features.
_STEM_BYTES = (4, 5, 6)
_IS_WORD_BYTE = np.array([code > 0x7F or chr(code).isalnum() for code in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Sentences:
    """The sentences in a batch of texts, indexed consecutively across the batch.

    A sentence has at least one word. It ends at a line break, or at ``.``, ``!`` or ``?`` followed
    by whitespace. Words are lowercased runs of letters and digits.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    word_starts: np.ndarray
    word_lengths: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
        )
        data, offsets = byte_view(normalized)
        starts, lengths = find_runs(_IS_WORD_BYTE.take(data), offsets)
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        ends = np.flatnonzero(
            is_terminator[:-1] & (data[1:] <= ord(" ")) | (data[:-1] == ord("\n"))
        )
        first_words = np.union1d(
            np.searchsorted(starts, ends), np.searchsorted(starts, offsets)
        )
        return cls(
            data, offsets, starts, lengths, first_words[first_words < len(starts)]
        )

    def __len__(self) -> int:
        return len(self.first_words)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each sentence."""
        return (
            np.searchsorted(
                self.text_bounds, self.word_starts[self.first_words], "right"
            )
            - 1
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and sentence index of every word and stem."""
        starts = self.word_starts
        lengths = self.word_lengths
        word_to_sentence = np.repeat(
            np.arange(len(self)), np.diff(self.first_words, append=len(starts))
        )
        hashes = [hash_spans(self.data, starts, lengths)]
        sentence_indices = [word_to_sentence]
        for size in _STEM_BYTES:
            long_words = np.flatnonzero(lengths >= size)
            hashes.append(
                hash_spans(
                    self.data,
                    starts[long_words],
                    np.full(len(long_words), size),
                    seed=size,
                )
            )
            sentence_indices.append(word_to_sentence[long_words])
        return np.concatenate(hashes).view(np.int64), np.concatenate(sentence_indices)

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of the given sentences within their texts.

        A span runs from the start of the first word to the end of the last word.
        """
        last_words = np.append(self.first_words, len(self.word_starts))[indices + 1] - 1
        continuation_offsets = np.flatnonzero(self.data >> 6 == 0b10)
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_offsets, byte_offset)
            for byte_offset in (
                self.text_bounds[self.texts()[indices]],
                self.word_starts[self.first_words[indices]],
                self.word_starts[last_words] + self.word_lengths[last_words],
            )
        )
        return start - text_start, end - text_start
