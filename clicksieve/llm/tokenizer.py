"""Pretrained tokenizers with a pre-token cache, so repeated words in a corpus rarely need to be re-encoded.

A pre-token is a substring that tokenizes the same way regardless of context. Safe split points are derived from the
tokenizer when it is loaded. If it has none, texts are encoded whole.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from functools import lru_cache
from itertools import product
from pathlib import Path
from string import ascii_letters, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from sentencepiece import SentencePieceProcessor

from clicksieve.llm.runtime import BATCH_BYTES
from clicksieve.llm.words import from_utf8_buffer, to_utf8_buffer

# Use a full batch per chunk, because every chunk requires a scan of the entire pre-token cache.
TOKENIZER_CHUNK_BYTES = BATCH_BYTES
MEMO_BYTES = 32 << 20

_ENCODE_AT_ONCE = 4096
_IDS = pa.list_(pa.int32())

# Edge-case fragments, concatenated in threes to verify that splitting does not change the tokenization.
_AWKWARD = (
    "",
    " ",
    "  ",
    "\n",
    "\t",
    "word",
    "Été",
    "́ﬁ",
    "'s",
    "42",
    ".",
    ",!",
    "▁",
    "語",
    "<|endoftext|>",
)


class TokenizerFile(NamedTuple):
    """The contents of a Hugging Face ``.json`` or SentencePiece ``.model`` file, typically a few megabytes."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read from an absolute path, or one relative to ``directory`` (default: the TOKENIZER_DIR env variable)."""
        path = (
            Path(name)
            if Path(name).is_absolute()
            else Path(directory or os.environ["TOKENIZER_DIR"], name)
        )
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())


@lru_cache(maxsize=1)
def load_tokenizer(file: TokenizerFile) -> Tokenizer:
    """Return the per-process tokenizer instance, whose cache is reused across tasks."""
    return (
        _HuggingFaceTokenizer if file.suffix == ".json" else _SentencePieceTokenizer
    )(file.content)


class Tokenizer(ABC):
    """Caching tokenizer that matches the underlying library's output, without BOS, EOS or padding tokens."""

    def __init__(self) -> None:
        # Lookup table indexed by byte pair: true if it is safe to split between the two bytes.
        self._cuts = np.zeros((256, 256), bool)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _IDS)
        self._uses = np.zeros(0, np.float32)

    @abstractmethod
    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each string independently with the underlying library, bypassing the cache."""

    @abstractmethod
    def vocabulary(self) -> list[str]:
        """Return the vocabulary as candidate pre-token strings that may encode to each token."""

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens of all texts and each text's offsets into them."""
        data, text_offsets = to_utf8_buffer(self._prepared(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_utf8_buffer(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, text_offsets
        )

    def merge(self, unique_pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of unique pre-tokens, caching the most frequently used up to ``MEMO_BYTES``."""
        input_indices = (
            pc.index_in(self._known, unique_pre_tokens).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_pre_tokens), -1)
        cache_indices[input_indices[hits]] = hits
        misses = unique_pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        batches = (
            misses[start : start + _ENCODE_AT_ONCE].to_pylist()
            for start in range(0, len(misses), _ENCODE_AT_ONCE)
        )
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                *(pa.array(self.encode(batch), _IDS) for batch in batches),
            ]
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.float32)])
        self._uses[hits] += 1
        ids = self._known_ids.take(cache_indices)
        while self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            self._forget_a_quarter()
        return ids

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pre_tokens, offsets = self.pre_tokens(texts)
        ids = self.merge(pre_tokens.dictionary).take(pre_tokens.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _forget_a_quarter(self) -> None:
        eviction_cutoff = len(self._uses) // 4
        retained = np.sort(
            np.argpartition(self._uses, eviction_cutoff)[eviction_cutoff + 1 :]
        )
        self._known, self._known_ids = self._known.take(retained), self._known_ids.take(
            retained
        )
        self._uses = self._uses[retained] * np.float32(0.9)

    def _adopt_if_harmless(
        self, split_mask: np.ndarray, texts: list[str], expected_ids: list[list[int]]
    ) -> bool:
        previous_mask, self._cuts = self._cuts, self._cuts | split_mask
        pre_tokens, offsets = self.pre_tokens(pa.array(texts))
        ids = pa.array(self.encode(pre_tokens.dictionary.to_pylist()), _IDS).take(
            pre_tokens.indices
        )
        ids_match = (
            pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values).to_pylist()
            == expected_ids
        )
        if not ids_match:
            self._cuts = previous_mask
        return ids_match


def _edge_case_texts() -> list[str]:
    return ["".join(parts) for parts in product(_AWKWARD, repeat=3)]


class _SentencePieceTokenizer(Tokenizer):
    """SentencePiece backend. Splits between characters that are never adjacent in a piece, as no merge can join them.

    This is only valid for models that do not normalize text, add a leading space and use byte fallback.
    """

    # Appended to a serialized model, this sets ``normalizer_spec.add_dummy_prefix`` to false.
    _WITHOUT_LEADING_SPACE = b"\x1a\x02\x18\x00"

    def __init__(self, content: bytes):
        super().__init__()
        original = SentencePieceProcessor(model_proto=content)
        texts = _edge_case_texts()
        self._model = SentencePieceProcessor(
            model_proto=content + self._WITHOUT_LEADING_SPACE
        )
        self._adds_leading_space = True

        split_mask = np.ones((256, 256), bool)
        split_mask[:, 0x80:0xC0] = False
        for piece in map(str.encode, self.vocabulary()):
            for byte_pair in zip(piece, piece[1:]):
                split_mask[byte_pair] = False
        has_byte_fallback = original.is_byte(original.piece_to_id("<0x00>"))
        if not (
            has_byte_fallback
            and self._adopt_if_harmless(
                split_mask, texts, original.encode(texts, num_threads=1)
            )
        ):
            self._model = original
            self._adds_leading_space = False

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        return self._model.encode(pre_tokens, num_threads=1)

    def vocabulary(self) -> list[str]:
        model = self._model
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_checks)
        )
        return [
            model.id_to_piece(token_id).replace("▁", " ") for token_id in regular_ids
        ]

    def _prepared(self, texts: pa.Array) -> pa.Array:
        if not self._adds_leading_space:
            return texts
        texts = pc.replace_substring(texts.cast(pa.string()), "▁", " ")
        return pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )


class _HuggingFaceTokenizer(Tokenizer):
    """Hugging Face backend. Splits at common word boundaries where the library's pre-tokenizer also splits."""

    # Candidate boundaries as (left characters, right characters). Splitting is byte-based, so the accented letters
    # and Unicode spaces represent all characters that share their final byte.
    _BOUNDARIES = (
        (ascii_letters + digits + punctuation, " "),
        (ascii_letters + digits + punctuation, "\n"),
        (ascii_letters, ".,"),
        (
            [
                *map(chr, range(0xC0, 0x100)),
                *filter(str.isspace, map(chr, range(0x80, 0x3001))),
            ],
            " ",
        ),
    )

    def __init__(self, content: bytes):
        super().__init__()
        # Disable parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        texts = _edge_case_texts()
        expected_ids = self.encode(texts)
        for left_chars, right_chars in self._BOUNDARIES:
            split_mask, no_split_mask = np.zeros((2, 256, 256), bool)
            for left, right in product(left_chars, right_chars):
                (split_mask if self._splits_between(left, right) else no_split_mask)[
                    left.encode()[-1], ord(right)
                ] = True
            self._adopt_if_harmless(split_mask & ~no_split_mask, texts, expected_ids)

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                pre_tokens, add_special_tokens=False
            )
        ]

    def vocabulary(self) -> list[str]:
        tokens = self._library.decode_batch(
            [[token_id] for token_id in range(self._library.get_vocab_size())]
        )
        suffix = getattr(self._library.model, "end_of_word_suffix", None)
        return (
            [
                prefix + token.removesuffix(suffix)
                for token in tokens
                for prefix in ("", " ")
            ]
            if suffix
            else tokens
        )

    def _splits_between(self, left: str, right: str) -> bool:
        added_tokens = self._library.get_added_tokens_decoder().values()
        pre_tokenizer = self._library.pre_tokenizer
        byte_pair = (left + right).encode()[-2:]
        if not pre_tokenizer or any(
            token.rstrip or byte_pair in token.content.encode()
            for token in added_tokens
        ):
            return False
        return all(
            start > 0 or end <= 1
            for _, (start, end) in pre_tokenizer.pre_tokenize_str(left + right)
        )
