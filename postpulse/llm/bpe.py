"""BPE encoding and decoding, with merges applied through an inverted index of pair occurrences.

Encoders usually merge one word at a time. Here each task concatenates the distinct pre-tokens of its partition
and indexes the positions of every adjacent pair. It then processes the merge ranks that occur in ascending order,
merging all occurrences of a pair at once and adding the newly created pairs to the index under their ranks.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from postpulse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_string_buffers,
    find_sorted,
    list_array,
    list_lengths,
    find_run_offsets,
    slice_by_weight,
    iter_text_chunks,
)
from postpulse.llm.corpus import passthrough_struct, text_or_empty
from postpulse.llm.pre_tokens import (
    BYTE_TO_CHAR,
    PreTokenizer,
    PreTokens,
    read_tokenizer_definition,
    vocab_string_to_bytes,
)
from postpulse.sources.tables import repartition_if_small

# A partition that exceeds either limit is split across several indexes to bound task memory.
_TEXT_BYTES_PER_INDEX = 32 << 20
_DISTINCT_BYTES_PER_INDEX = 5 << 20

_BYTES_PER_CHUNK = 2 << 20
_IDS_PER_CHUNK = 1 << 20
_TOMBSTONE = -1

_OUTPUT_TYPES = {
    "ids": ArrayType(IntegerType()),
    "id_bytes": BinaryType(),
    "decoded": StringType(),
}


def encode(
    docs: DataFrame, tokenizer_path: str, outputs: Iterable[str] = ("ids",)
) -> DataFrame:
    """Encode each `text` with the given `tokenizer.json`, without adding special tokens, truncating or padding.

    Returns the other columns of `docs`, `n_tokens` and the requested `outputs`, replacing columns of the same name:

    - `ids`: the token ids;
    - `id_bytes`: the token ids as little-endian unsigned 32-bit integers;
    - `decoded`: the token ids decoded back to text, including special tokens.

    Rows are encoded independently, so duplicate rows and null document ids are preserved. Null text is treated as
    empty and produces no tokens. Texts of any length are encoded in full. Empty input returns an empty DataFrame.
    """
    outputs = list(outputs)
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    passthrough = passthrough_struct(docs, "text", "n_tokens", *outputs)
    df = repartition_if_small(
        docs.select(passthrough.alias("row"), text_or_empty().alias("text"))
    )
    fields = [StructField(name, _OUTPUT_TYPES[name]) for name in outputs]
    schema = StructType([df.schema["row"], *fields]).add("n_tokens", "long")
    return df.mapInArrow(partial(_encode_rows, definition, outputs), schema).select(
        "row.*", "n_tokens", *outputs
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with the `decoded` text. Null lists are treated as empty, and unknown or null ids are skipped."""
    definition = encoded.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    df = encoded.select(
        passthrough_struct(encoded, "ids", "decoded").alias("row"),
        F.col("ids").cast("array<long>"),
    )

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition.value)
        for batch in batches:
            for chunk in slice_by_weight(
                list_lengths(batch["ids"]) + 1, _IDS_PER_CHUNK
            ):
                yield pa.record_batch(
                    {
                        "row": batch["row"][chunk],
                        "decoded": vocabulary.decode(batch["ids"][chunk]),
                    }
                )

    schema = StructType([df.schema["row"]]).add("decoded", "string")
    return df.mapInArrow(decode_rows, schema).select("row.*", "decoded")


class Vocabulary:
    """The tokens and merges of a byte-level BPE model, stored as arrays."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model.get("continuing_subword_prefix")
            or model.get("ignore_merges")
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(
                "subword prefixes, ignore_merges and decoders other than ByteLevel are not supported"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array(
            [vocab[chr(code_point)] for code_point in BYTE_TO_CHAR], np.int32
        )
        self._final_ids = np.array(
            [vocab[chr(code_point) + suffix] for code_point in BYTE_TO_CHAR], np.int32
        )

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64
        ).reshape(-1, 3)
        pair_keys = self._merges[:, 0] << 32 | self._merges[:, 1]
        self._ranks = np.argsort(pair_keys)
        self._pair_keys = pair_keys[self._ranks]

        self._joins_bytes = decoder == "ByteLevel"
        tokens = {
            token_id: (
                vocab_string_to_bytes(token) if self._joins_bytes else token.encode()
            )
            for token, token_id in vocab.items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )

        creation_rank = np.full(len(self._tokens), -1)
        np.maximum.at(creation_rank, self._merges[:, 2], np.arange(len(self._merges)))
        if (
            creation_rank[self._merges[:, :2]].max(axis=1, initial=-1)
            >= np.arange(len(self._merges))
        ).any():
            raise ValueError(
                "a merge uses a token that a later merge makes, so ranks cannot be applied in order"
            )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply the BPE merges and return the token ids of each pre-token. Pre-tokens must be non-empty."""
        offsets, data = get_string_buffers(pre_tokens)
        end = len(data)
        # Each pre-token is a doubly linked list of symbols. Both ends point to a sentinel slot that matches no pair.
        symbols = np.append(self._inner_ids[data], np.int32(_TOMBSTONE))
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        prev_pos = np.arange(-1, end, dtype=np.int32)
        next_pos = np.arange(1, end + 2, dtype=np.int32)
        prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = end

        positions_by_rank: dict[int, list[np.ndarray]] = defaultdict(list)
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            matches = find_sorted(
                self._pair_keys,
                symbols[positions].astype(np.int64) << 32
                | symbols[next_pos[positions]],
            )
            ranks = self._ranks[matches[matches >= 0]]
            positions = positions[matches >= 0]
            order = np.argsort(ranks)
            run_offsets = find_run_offsets(ranks[order])
            positions = positions[order]
            for rank, (start, stop) in zip(
                ranks[order[run_offsets[:-1]]].tolist(), pairwise(run_offsets.tolist())
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank[rank].append(positions[start:stop])

        for start in range(0, end, _IDS_PER_CHUNK):
            index_pairs(
                np.arange(start, min(end, start + _IDS_PER_CHUNK), dtype=np.int32)
            )
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._merges[rank].tolist()
            positions = np.concatenate(positions_by_rank.pop(rank))
            # Drop stale entries, where an earlier merge has already consumed one of the two symbols.
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if left == right:
                positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
            if len(positions):
                symbols[next_pos[positions]], symbols[positions] = _TOMBSTONE, merged
                next_pos[positions] = next_pos[next_pos[positions]]
                prev_pos[next_pos[positions]] = positions
                left_neighbours = prev_pos[positions]
                index_pairs(
                    np.concatenate([left_neighbours[left_neighbours != end], positions])
                )
        is_live = symbols[:end] != _TOMBSTONE
        return list_array(lengths_to_offsets(is_live)[offsets], symbols[:end][is_live])

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(list_lengths(ids))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if not self._joins_bytes:
            return pc.binary_join(list_array(offsets, tokens), b" ").view(pa.string())
        joined = pc.binary_join(list_array(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs of overlapping pairs such as "aaaaa"."""
    indices = np.arange(len(positions))
    overlaps_previous = np.zeros(len(positions), bool)
    overlaps_previous[1:] = next_pos[positions[:-1]] == positions[1:]
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices))) % 2
        == 0
    ]


def _iter_chunk_groups(
    pre_tokenizer: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple[pa.Array, PreTokens]]]:
    """Pre-tokenize a partition's chunks and yield them in groups that share one pair index."""
    group, text_bytes = [], 0
    for chunk in iter_text_chunks(batches, _BYTES_PER_CHUNK):
        # Copy the rows, since a slice would keep the texts of the whole batch in memory.
        group.append(
            (
                chunk["row"].take(np.arange(len(chunk))),
                pre_tokenizer.split(chunk["text"]),
            )
        )
        text_bytes += chunk["text"].nbytes
        distinct_bytes = sum(chunk_tokens.distinct.nbytes for _, chunk_tokens in group)
        if (
            text_bytes >= _TEXT_BYTES_PER_INDEX
            or distinct_bytes >= _DISTINCT_BYTES_PER_INDEX
        ):
            yield group
            group, text_bytes = [], 0
    if group:
        yield group


def _encode_rows(
    definition, outputs: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = PreTokenizer(definition.value)
    vocabulary = Vocabulary(definition.value)
    added_tokens = pa.array(pre_tokenizer.added_ids, pa.binary())
    added_ids = pa.array(
        [[token_id] for token_id in pre_tokenizer.added_ids.values()],
        pa.list_(pa.int32()),
    )
    converters = {
        "ids": lambda ids: ids,
        "id_bytes": lambda ids: binary_array(
            ids.offsets.to_numpy(), ids.flatten().to_numpy().astype("<u4")
        ),
        "decoded": vocabulary.decode,
    }
    for group in _iter_chunk_groups(pre_tokenizer, batches):
        # Added tokens come first in the dictionary and already have ids, so they skip merging.
        pre_tokens = pa.concat_arrays(
            [added_tokens, *(chunk_tokens.distinct for _, chunk_tokens in group)]
        ).dictionary_encode()
        id_lists = pa.concat_arrays(
            [added_ids, vocabulary.merge(pre_tokens.dictionary[len(added_ids) :])]
        )
        start = len(added_ids)
        for rows, chunk_tokens in group:
            ids = chunk_tokens.joined(
                id_lists.take(
                    pre_tokens.indices[start : start + len(chunk_tokens.distinct)]
                )
            )
            start += len(chunk_tokens.distinct)
            yield pa.record_batch(
                {
                    "row": rows,
                    **{name: converters[name](ids) for name in outputs},
                    "n_tokens": list_lengths(ids),
                }
            )
