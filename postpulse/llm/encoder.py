"""Encode a task's texts as token ids, appending an end-of-document id to each text."""

import numpy as np
import pyarrow as pa

from postpulse.llm.arrays import list_lengths
from postpulse.llm.pre_tokens import PreTokenizer

_CACHED_PRE_TOKENS = 500_000


class DocumentEncoder:
    """Encodes texts with the tokenizer library's model, caching pre-token results to avoid repeated model calls."""

    def __init__(self, definition: str, end_id: int):
        self._splitter = PreTokenizer(definition)
        self._end_id = end_id
        self.id_type = np.dtype(
            "<u2" if max(self._splitter.n_ids - 1, end_id) < 1 << 16 else "<u4"
        )
        self._forget()

    def _forget(self) -> None:
        self._known, self._pieces = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and a flat array of all token ids, in order."""
        if len(self._known) > _CACHED_PRE_TOKENS:
            self._forget()
        pre_tokens = self._splitter.split(texts)
        n_cached = len(self._known)
        merged = pa.concat_arrays(
            [self._known, pre_tokens.distinct]
        ).dictionary_encode()
        new_pieces = self._splitter.pieces(merged.dictionary[n_cached:])
        self._known, self._pieces = merged.dictionary, pa.concat_arrays(
            [self._pieces, new_pieces]
        )
        token_ids = pre_tokens.joined(self._pieces.take(merged.indices[n_cached:]))
        flat_ids = token_ids.flatten().to_numpy().astype(self.id_type)
        return list_lengths(token_ids) + 1, np.insert(
            flat_ids, token_ids.offsets.to_numpy()[1:], self._end_id
        )
