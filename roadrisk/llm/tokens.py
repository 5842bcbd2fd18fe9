"""Tokenizers that report the character span of every token."""

from __future__ import annotations

import base64
import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END_OF_TEXT = "<|endoftext|>"

# Standard pre-tokenization pattern for byte-level BPE. Whitespace matches are capped at 65,536 characters because the
# lookahead after a much longer run overflows the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s"
)


class RankTokenizer:
    """Byte-level BPE tokenizer loaded from a ``tiktoken`` rank file.

    The end-of-text token and ``markers`` are added as special tokens after the highest rank. Tokens cover the input
    bytes without gaps or overlap, so offsets are cumulative counts of the characters that start in each token.
    """

    def __init__(self, path: Path, markers: Sequence[str]):
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self.controls = [END_OF_TEXT, *markers]
        special = {
            text: rank
            for rank, text in enumerate(self.controls, max(ranks.values()) + 1)
        }
        self._bpe = tiktoken.Encoding(
            path.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )

        self._begun, self._touched = np.zeros((2, self._bpe.n_vocab), np.int64)
        for token, rank in [
            *ranks.items(),
            *((text.encode(), rank) for text, rank in special.items()),
        ]:
            is_char_start = [byte >> 6 != 0b10 for byte in token]
            self._begun[rank], self._touched[rank] = (
                sum(is_char_start),
                sum(is_char_start[1:]) + 1,
            )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and (start, end) offsets. A character split across tokens is included in each span."""
        ids = self._bpe.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        ends = self._begun[ids].cumsum()
        return ids, np.column_stack([ends - self._touched[ids], ends])

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode(ids.tolist())


class JsonTokenizer:
    """Tokenizer loaded from a Hugging Face ``tokenizers`` JSON file, with ``markers`` added as special tokens.

    Several times slower than :class:`RankTokenizer`.
    """

    def __init__(self, path: Path, markers: Sequence[str]):
        # Disable post-processors, which trim whitespace from the offsets, and truncation, which would drop text.
        config = json.loads(path.read_bytes()) | {
            "post_processor": None,
            "truncation": None,
            "padding": None,
        }
        self._model = Tokenizer.from_str(json.dumps(config))
        self._model.add_special_tokens(list(markers))
        self.controls = [
            token.content
            for token in self._model.get_added_tokens_decoder().values()
            if token.special
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and (start, end) offsets."""
        encoding = self._model.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.array(
            encoding.offsets, np.int64
        ).reshape(-1, 2)

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist(), skip_special_tokens=False)


def load_tokenizer(path: Path, markers: Sequence[str]) -> RankTokenizer | JsonTokenizer:
    """Load a tokenizer from a ``.json`` file or a rank file. Each of ``markers`` is encoded as a single token."""
    return (JsonTokenizer if path.suffix == ".json" else RankTokenizer)(path, markers)
