"""Text encoding with a public tokenizer, cached to avoid re-encoding repeated words.

Each text is split into *pre-tokens* (roughly words) at boundaries that no token can span. The
tokenizer backend encodes only the pre-tokens that are missing from the worker's cache. The
resulting token IDs match those the backend produces for the full text. If a tokenizer's
configuration is not known to be safe to split this way, texts are encoded whole.
"""

import hashlib
import json
import os
from array import array
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    concat_ranges,
)
from tallyhouse.llm.hashing import FingerprintIndex, compute_fingerprints
from tallyhouse.llm.workers import worker_cache

TOKEN_ID_DTYPE = np.dtype("<u4")

# A worker's cache is cleared when either limit is exceeded, which caps it at about 80 MB.
_CACHED_PRETOKENS = 1_900_000
_CACHED_IDS = 12_000_000
_PRETOKENS_PER_CALL = 4096

_SPLIT_BEFORE_BYTES = b" \n.,"
_SPACE_MARK = "▁"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Tokenizer pipeline steps that end a token at every split point, then steps unaffected by splits.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPING = ({"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},)
_LOCAL_NORMALIZERS = ({"type": "NFC"}, {"type": "Lowercase"})
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""

    suffix: str
    digest: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        content = Path(path).read_bytes()
        return cls(Path(path).suffix, hashlib.sha256(content).hexdigest(), content)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@worker_cache
def worker_encoder(file: TokenizerFile) -> "CachingEncoder":
    """Return this worker's encoder for ``file``. Its cache is shared across an operator's tasks."""
    backend_cls = _SentencePiece if file.suffix == ".model" else _Tokenizers
    return CachingEncoder(backend_cls(file.content))


class CachingEncoder:
    """Encodes texts to token IDs without added special tokens, truncation or padding."""

    def __init__(self, backend: "_Tokenizers | _SentencePiece"):
        self.vocabulary_size = backend.vocabulary_size
        self._library = backend
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and the offsets delimiting each text."""
        pretokens, text_offsets = self.pretokenize(texts)
        entries = self._entries(pretokens.dictionary)
        starts, lengths = self._spans(entries)
        ids = np.asarray(self._ids)[concat_ranges(starts, lengths)]
        encoded = binary_array(ids.astype(TOKEN_ID_DTYPE), lengths_to_offsets(lengths))
        data, offsets = byte_view(encoded.take(pretokens.indices))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def pretokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of ``texts`` in order and the offsets delimiting each text."""
        data, offsets = byte_view(self._library.prepare(texts))
        is_split = np.zeros(len(data) + 1, bool)
        pos = np.flatnonzero(data[1:-1] <= max(_SPLIT_BEFORE_BYTES))
        is_split[pos + 1] = self._library.may_cut(
            data[pos], data[1:][pos], data[2:][pos]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return binary_array(data, splits).dictionary_encode(), np.searchsorted(
            splits, offsets
        )

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count for each of the distinct ``pretokens``."""
        return self._spans(self._entries(pretokens))[1]

    def _forget(self) -> None:
        self._index = FingerprintIndex()
        self._ids = array("H" if self.vocabulary_size <= 1 << 16 else "I")
        self._bounds = array("i", [0])

    def _spans(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.asarray(self._bounds)
        return offsets[entries], offsets[entries + 1] - offsets[entries]

    def _entries(self, pretokens: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``pretokens``, encoding any cache misses."""
        if len(self._index) > _CACHED_PRETOKENS or len(self._ids) > _CACHED_IDS:
            self._forget()
        keys = compute_fingerprints(pretokens)
        entries = self._index.find(keys)
        missing = np.flatnonzero(entries < 0)
        for start in range(0, len(missing), _PRETOKENS_PER_CALL):
            batch = pretokens.take(missing[start : start + _PRETOKENS_PER_CALL])
            texts = [
                raw.decode(errors="replace")
                for raw in batch.to_numpy(zero_copy_only=False)
            ]
            for ids in self._library.encode(texts):
                self._ids.fromlist(ids)
                self._bounds.append(len(self._ids))
        entries[missing] = self._index.add(keys[:, missing])
        return entries


def _byte_mask(members: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


class _Tokenizers:
    """Backend for ``tokenizers`` files. The split pattern determines the safe split points."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

        self._between = np.zeros((256, 256), bool)
        self._opens_word = np.zeros(256, bool)
        rules = json.loads(content)
        if _splits_at_words(rules):
            alphanumeric = _byte_mask(
                bytes(code for code in range(128) if chr(code).isalnum())
            )
            self._between[np.ix_(_byte_mask(range(0x21, 0x7F)), _byte_mask(b" \n"))] = (
                True
            )
            self._between[np.ix_(alphanumeric, _byte_mask(b".,"))] = True
            special = bytes(
                token["content"].encode()[0] for token in rules["added_tokens"]
            )
            self._opens_word = _byte_mask(range(0x21, 256)) & ~_byte_mask(
                _UNICODE_SPACE_LEAD_BYTES + special
            )

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def may_cut(
        self, before: np.ndarray, current: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        return (
            self._between[before, current]
            | (current == ord(" ")) & self._opens_word[after]
        )

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(pretokens, add_special_tokens=False)
        return [encoding.ids for encoding in encoded]


def _splits_at_words(rules: dict) -> bool:
    def get_steps(stage: str, members: str) -> list[dict]:
        return rules[stage].get(members, [rules[stage]]) if rules.get(stage) else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    drops_whitespace = first.get("behavior") == "Removed"
    normalizers = _LOCAL_NORMALIZERS + (
        (_WHITESPACE_NORMALIZER,) if drops_whitespace else ()
    )
    return (
        matches_any(first, _SPLITTING_STEPS)
        and all(matches_any(step, _BYTE_MAPPING) for step in rest)
        and all(
            matches_any(step, normalizers)
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            any(
                token[flag]
                for flag in ("lstrip", "rstrip", "single_word", "normalized")
            )
            or set(token["content"].encode()) & set(_SPLIT_BEFORE_BYTES)
            for token in rules["added_tokens"]
        )
    )


class _SentencePiece:
    """Backend for ``sentencepiece`` models. Splits only between characters no piece spans."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = model.vocab_size()
        pieces = model.id_to_piece(list(range(self.vocabulary_size)))

        probe = "  AＡﬁ é\t\n  "
        self._is_cuttable = (
            model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
            and "<0x0A>" in pieces
            and not any("\n" in piece for piece in pieces)
        )
        self._between = np.zeros((256, 256), bool)
        self._between[:, _byte_mask(_SPLIT_BEFORE_BYTES)] = self._is_cuttable
        for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
            for variant in {left, left.replace(_SPACE_MARK, " ")}:
                lead_byte = right.replace(_SPACE_MARK, " ").encode()[0]
                self._between[variant.encode()[-1], lead_byte] = False

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Prepend the leading space that the model would add to each text."""
        if not self._is_cuttable:
            return texts
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def may_cut(
        self, before: np.ndarray, current: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        return self._between[before, current]

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        if not self._is_cuttable:
            return self._model.encode(pretokens, num_threads=1)
        # A newline never merges, so it separates the model's leading space from the pre-token.
        prefixed_ids = self._model.encode(
            ["\n" + text for text in pretokens], num_threads=1
        )
        return [ids[2:] for ids in prefixed_ids]
