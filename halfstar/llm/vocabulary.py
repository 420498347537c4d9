"""A byte-pair encoding (BPE) vocabulary loaded from a trained tokenizer's JSON file."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from halfstar.llm.batches import spread
from halfstar.llm.merging import MergeTable
from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The two pre-tokenization patterns implemented here. Others use the tokenizer's own pre-tokenizer.
WORD_PATTERN_WITHOUT_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
WORD_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# In byte-level BPE, printable bytes map to themselves and the rest to code points from 256 up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

_NON_LATIN_PATTERN = re.compile("[^\0-ſ]")


@dataclass(frozen=True)
class Splitter:
    """Normalizes text and pre-tokenizes it into words. BPE merges apply within each word."""

    pattern: regex.Pattern | None
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer

    def words(self, text: str) -> list[str]:
        if (
            self.pattern is None
            or not text.isascii()
            and _has_unicode_version_sensitive_chars(text)
        ):
            normalized = (
                self.normalizer.normalize_str(text) if self.normalizer else text
            )
            return [
                _token_to_bytes(word).decode()
                for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        if self.normalizer:
            # Match per-character lowercasing, which never produces the word-final form of sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.pattern.findall(text)


@dataclass(frozen=True)
class Vocabulary:
    """Encodes and decodes batches of texts without adding or skipping special tokens."""

    splitter: Splitter
    special: Mapping[str, int]
    inner_tokens: np.ndarray
    final_tokens: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        content = Path(
            directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename
        ).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(content)
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        return cls(
            Splitter(
                _get_known_pattern(config),
                tokenizer.normalizer,
                tokenizer.pre_tokenizer,
            ),
            special_tokens,
            np.array([vocab[char] for char in _BYTE_TO_CHAR], np.int32),
            np.array([vocab[char + suffix] for char in _BYTE_TO_CHAR], np.int32),
            MergeTable.of(
                {
                    (vocab[a], vocab[b]): vocab[a + b]
                    for a, b in config["model"]["merges"]
                }
            ),
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()),
            b"" if config["decoder"] else b" ",
        )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word in the batch is encoded once."""
        words_per_text = [self._words(text) for text in texts]
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.string()
        ).dictionary_encode()
        tokens, starts, counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        offsets = np.append(0, counts[word_indices].cumsum())[
            np.cumsum([0, *map(len, words_per_text)])
        ]
        ids = tokens[spread(starts[word_indices], counts[word_indices])]
        return pa.ListArray.from_arrays(np.int32(offsets), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. A null list gives an empty string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self.spellings))
        token_bytes = self.spellings.take(pa.array(flat_ids, mask=out_of_range))
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        if token_bytes.null_count:
            is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)
            token_bytes = token_bytes.drop_null()
            offsets = np.append(0, is_known.cumsum())[offsets]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.int32(offsets), token_bytes), self.separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return self.splitter.words(text)
        longest_first = sorted(self.special, key=len, reverse=True)
        parts = re.split(f"({'|'.join(map(re.escape, longest_first))})", text)
        words_per_part = (
            [part] if i % 2 else self.splitter.words(part)
            for i, part in enumerate(parts)
        )
        return list(chain.from_iterable(words_per_part))

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        ends = lengths.cumsum()
        starts = ends - lengths
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: lengths.sum()]
        tokens = self.inner_tokens[word_bytes]
        tokens[ends - 1] = self.final_tokens[word_bytes[ends - 1]]
        special_indices = pc.index_in(
            pa.array(list(self.special), pa.string()), words
        ).to_pylist()
        for index, token_id in zip(special_indices, self.special.values()):
            if index is not None:
                tokens[starts[index]], lengths[index] = token_id, 1
        return tokens, starts, self.merges.apply(tokens, starts, lengths)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _has_unicode_version_sensitive_chars(text: str) -> bool:
    """Check for letters or marks whose properties may differ between Unicode versions."""
    return any(
        unicodedata.ucd_3_2_0.category(char) == "Cn"
        and unicodedata.category(char) != "So"
        for char in set(_NON_LATIN_PATTERN.findall(text))
    )


def _get_pre_tokenizer_steps(config: Mapping) -> list[Mapping]:
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _get_known_pattern(config: Mapping) -> regex.Pattern | None:
    *split_steps, last_step = _get_pre_tokenizer_steps(config)
    settings = (
        config["normalizer"],
        split_steps,
        last_step["use_regex"],
        last_step["add_prefix_space"],
    )
    split_config = {
        "pattern": {"Regex": WORD_PATTERN_WITHOUT_SPACES},
        "behavior": "Removed",
        "invert": True,
    }
    normalizer_config = {"type": "Sequence", "normalizers": NORMALIZER_STEPS}
    if settings == (
        normalizer_config,
        [{"type": "Split", **split_config}],
        False,
        False,
    ):
        return regex.compile(WORD_PATTERN_WITHOUT_SPACES)
    return (
        regex.compile(WORD_PATTERN_WITH_SPACES)
        if settings == (None, [], True, False)
        else None
    )


def _check_supported(config: Mapping) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        )
        or any(token["normalized"] and config["normalizer"] for token in added_tokens)
        or _get_pre_tokenizer_steps(config)[-1]["type"] != "ByteLevel"
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
