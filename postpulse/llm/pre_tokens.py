"""Batch pre-tokenization for byte-level BPE tokenizers, with output identical to the `tokenizers` library.

The library takes about 10 microseconds per word. To reduce that cost, texts are first split at guaranteed pre-token
boundaries, the resulting segments are deduplicated, and single-word segments bypass the library entirely.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.arrays import (
    binary_array,
    get_string_buffers,
    is_word_byte,
    list_array,
)

# Prefix that flags a pre-token as an added token, such as end-of-text. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points from U+0100 up.
_IS_VISIBLE = np.array(
    [0x21 <= byte <= 0x7E or (byte >= 0xA1 and byte != 0xAD) for byte in range(256)]
)
BYTE_TO_CHAR = np.where(
    _IS_VISIBLE, np.arange(256), 0xFF + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
_CHAR_TO_BYTE = {int(character): byte for byte, character in enumerate(BYTE_TO_CHAR)}

# Latin and Cyrillic letters that are already NFC-normalized and lowercase to one character in every Unicode version.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-ƿЀ-ҁ"

# Configuration used by tokenizers that lowercase their input and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read and validate a `tokenizer.json` on the driver, so that executors need neither the file nor the validation."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    step_types = [
        step.get("type")
        for step in pre_tokenizer_config.get("pretokenizers", [pre_tokenizer_config])
    ]
    if (
        config["model"]["type"] != "BPE"
        or config["model"].get("dropout")
        or "ByteLevel" not in step_types
    ):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer without dropout")
    for token in config["added_tokens"]:
        if any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"{path}: the added token {token['content']} is not matched literally"
            )
    return definition


def bytes_to_vocab_strings(pre_tokens: pa.Array) -> list[str]:
    """Convert pre-tokens from raw bytes to strings in the vocabulary's byte-level alphabet."""
    offsets, data = get_string_buffers(pre_tokens)
    return (
        np.insert(BYTE_TO_CHAR[data], offsets[1:], 0x20)
        .tobytes()
        .decode("utf-16-le")
        .split(" ")[:-1]
    )


def vocab_string_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    Text `i` consists of the pre-tokens `distinct[j]` for `j` in `index[text_bounds[i] : text_bounds[i + 1]]`.
    """

    distinct: pa.BinaryArray
    index: np.ndarray
    text_bounds: np.ndarray

    def joined(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given the token ids of each distinct pre-token."""
        expanded = token_ids.take(self.index)
        return list_array(
            expanded.offsets.to_numpy()[self.text_bounds], expanded.flatten()
        )


class PreTokenizer:
    """Runs the tokenizer pipeline steps that precede the BPE model. Pre-tokens are represented as UTF-8 bytes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.n_ids = tokenizer.get_vocab_size()
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self.added_ids = {
            ADDED_TOKEN_MARKER + content.encode(): token_id
            for content, token_id in added_tokens.items()
        }
        longest_first_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")

        normalizer_config, pre_tokenizer_config = (
            json.loads(step.__getstate__()) if step else {}
            for step in (self._normalizer, self._splitter)
        )
        first_step, *other_steps = pre_tokenizer_config.get(
            "pretokenizers", [pre_tokenizer_config]
        )
        self._drops_spaces = (
            normalizer_config.get("normalizers") == _WORD_NORMALIZERS
            and first_step
            == {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            }
            and [
                (step.get("use_regex"), step.get("add_prefix_space"))
                for step in other_steps
            ]
            == [(False, False)]
        )
        keeps_spaces = (
            not normalizer_config
            and not other_steps
            and first_step.get("use_regex")
            and not first_step.get("add_prefix_space")
        )
        # Other tokenizers fall back to processing unsplit texts, which is slower but gives the same result.
        has_standard_added_tokens = all(
            re.fullmatch(r"<\|\w+\|>", token) for token in added_tokens
        )
        self._may_cut = (
            bool(self._drops_spaces or keeps_spaces) and has_standard_added_tokens
        )

    def split(self, texts: pa.Array) -> PreTokens:
        text_offsets, data = get_string_buffers(texts)
        split_points = (
            _find_safe_split_points(data, text_offsets)
            if self._may_cut
            else text_offsets
        )
        segments = binary_array(split_points, data).dictionary_encode()
        segment_pre_tokens = self._split_segments(segments.dictionary)
        pre_tokens = segment_pre_tokens.flatten().dictionary_encode()
        expanded = list_array(
            segment_pre_tokens.offsets.to_numpy(), pre_tokens.indices
        ).take(segments.indices)
        offsets = expanded.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ]
        return PreTokens(
            pre_tokens.dictionary,
            expanded.flatten().to_numpy(),
            offsets.astype(np.int64),
        )

    def _split_segments(self, segments: pa.Array) -> pa.ListArray:
        strings = segments.view(pa.string())
        is_plain = pc.match_substring_regex(strings, f"^ ?[{PLAIN_LETTERS}]+$")
        is_word = is_plain.to_numpy(zero_copy_only=False) & self._may_cut
        words = strings.filter(is_word)
        if self._drops_spaces:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        fallback_pre_tokens = [
            self._split_by_library(segment)
            for segment in segments.filter(~is_word).to_pylist()
        ]
        arrays = [
            list_array(np.arange(len(words) + 1), words.view(pa.binary())),
            pa.array(fallback_pre_tokens, pa.list_(pa.binary())),
        ]
        return pa.concat_arrays(arrays).take(
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )

    def _split_by_library(self, segment: bytes) -> list[bytes]:
        pre_tokens = []
        for i, part in enumerate(
            self._added_pattern.split(segment.decode(errors="replace"))
        ):
            if i % 2:
                pre_tokens.append(ADDED_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    vocab_string_to_bytes(token)
                    for token, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token to token ids with the library's BPE model."""
        added_tokens = dict(
            zip(
                bytes_to_vocab_strings(pa.array(self.added_ids, pa.binary())),
                self.added_ids.values(),
            )
        )
        tokenize = self.model.tokenize
        token_ids = []
        offsets = [0]
        for word in bytes_to_vocab_strings(pre_tokens):
            token_ids += (
                [added_tokens[word]]
                if word in added_tokens
                else [token.id for token in tokenize(word)]
            )
            offsets.append(len(token_ids))
        return list_array(offsets, np.array(token_ids, np.int32))

    def piece_counts(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens that the library's BPE model produces for each pre-token."""
        counts = np.fromiter(
            map(len, map(self.model.tokenize, bytes_to_vocab_strings(pre_tokens))),
            np.int64,
            len(pre_tokens),
        )
        return np.where(
            pc.starts_with(pre_tokens, ADDED_TOKEN_MARKER).to_numpy(
                zero_copy_only=False
            ),
            1,
            counts,
        )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus byte positions that are pre-token boundaries regardless of the surrounding text."""
    padded = np.concatenate(
        [np.full(3, 0x20, np.uint8), data, np.full(1, 0x20, np.uint8)]
    )
    is_space = ~is_word_byte(data)
    # Exclude the apostrophe, which may start a contraction, and the delimiters of added tokens.
    candidates = np.flatnonzero(
        is_space | np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;=?@[]'))[data]
    )
    prev3, prev2, prev1, next_byte = (
        padded[candidates + shift] for shift in (0, 1, 2, 4)
    )

    def is_ascii_letter(byte: np.ndarray) -> np.ndarray:
        return ((byte | 0x20) >= ord("a")) & ((byte | 0x20) <= ord("z"))

    # In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    has_space_lead_byte = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    may_follow_space = (prev1 <= 0x20) | ((prev1 >= 0x80) & has_space_lead_byte)
    follows_letter = is_ascii_letter(prev1) | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    is_boundary = np.where(is_space[candidates], ~may_follow_space, follows_letter)
    is_single_newline = (
        is_boundary & (data[candidates] == 0x0A) & is_ascii_letter(next_byte)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[candidates[is_boundary]] = is_split_point[
        candidates[is_single_newline] + 1
    ] = is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
