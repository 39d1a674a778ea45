"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import re
import string
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetpulse.llm.chunks import ChunkCache, concat_bytes, map_chunks
from fleetpulse.llm.corpus import text_bytes
from fleetpulse.llm.tasks import Rows, map_rows

ID_BYTES = 4

# Byte classes. Non-ASCII whitespace starts with one of four UTF-8 lead bytes, so those are ambiguous (_DOUBTFUL).
_SPACE, _OTHER_WHITE, _DOUBTFUL, _VISIBLE, _LETTER, _STOP = range(6)
_BYTE_CLASSES = {
    _SPACE: b" ",
    _OTHER_WHITE: b"\t\n\v\f\r",
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,;:!?",
    _DOUBTFUL: b"\xc2\xe1\xe2\xe3\x1c\x1d\x1e\x1f",
}

# Byte-level models map printable bytes to their Latin-1 characters and the rest to code points from U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path | str,
    capacity: int = 2048,
    end_id: int = 0,
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Tokenize each document with a ``tokenizers`` JSON file, append ``end_id``, and split long documents.

    Only documents longer than ``capacity`` tokens are split, and only the first piece may be shorter
    than ``capacity``. Null or empty text yields just the end token. Document IDs may be null or
    non-unique, duplicate rows yield duplicate pieces, other columns are ignored, and empty input
    yields empty output.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the
        document), ``length``, and ``ids`` as little-endian unsigned integers of ``id_bytes`` bytes each.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if (
        max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)
        >= 256**id_bytes
    ):
        raise ValueError(f"the ids of {tokenizer_path} do not fit {id_bytes} bytes")
    return map_rows(
        docs.select("doc_id", text_bytes()),
        partial(_tokenize_partition, definition, capacity, end_id, id_bytes),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Encodes text to token IDs, caching the result per distinct word for byte-level tokenizers."""

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._ids = ChunkCache(self._encode, pa.large_binary())
        self._kinds = np.full(256, _VISIBLE, np.uint8)
        config = json.loads(definition)
        self._by_words = _is_plain_byte_level(config)
        if self._by_words:
            for byte_class, byte_values in _BYTE_CLASSES.items():
                self._kinds[list(byte_values)] = byte_class
            # An added token terminates the preceding text, which changes how its trailing whitespace is grouped.
            self._kinds[
                [token["content"].encode()[0] for token in config["added_tokens"]]
            ] = _DOUBTFUL

    def encode(self, rows: Rows) -> Rows:
        """Map (key, UTF-8 text) rows to (key, packed token IDs)."""
        for key, chunks in map_chunks(rows, self._cuts, self._ids):
            yield key, concat_bytes(chunks)

    def spellings(self) -> list[bytes]:
        """Return the raw bytes of each token of a byte-level tokenizer, indexed by token ID."""
        unicode_to_byte = {
            code_point: byte for byte, code_point in enumerate(_BYTE_TO_UNICODE)
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def _cuts(self, byte_values: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where the byte-level pre-tokenizer regex always splits.

        The last character of a whitespace run is a separate word, unless it is a space, which is
        prefixed to the next word. Punctuation is always split from the preceding letters.
        """
        byte_classes = self._kinds.take(byte_values)
        before = byte_classes[:-1]
        after = byte_classes[1:]
        is_whitespace_end = (before <= _OTHER_WHITE) & (after >= _VISIBLE)
        split_mask = is_whitespace_end & (before != _SPACE) | (before == _LETTER) & (
            after == _STOP
        )
        split_mask[:-1] |= is_whitespace_end[1:]
        return split_mask

    def _encode(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if self._by_words and _LATIN_WORD.fullmatch(text):
            # A single word needs no pre-tokenization, and applying the merges directly takes half the time.
            ids = [
                token.id
                for token in self._merge(
                    chunk.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits text with the byte-level regex without any preprocessing."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    delimiter_bytes = set(
        _BYTE_CLASSES[_SPACE] + _BYTE_CLASSES[_OTHER_WHITE] + _BYTE_CLASSES[_STOP]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(token["content"].isalpha() for token in config["added_tokens"])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or delimiter_bytes & set(token["content"].encode())
            for token in config["added_tokens"]
        )
    )


# Cache one encoder per Python worker so that the token IDs of frequent words are reused across tasks.
get_worker_encoder = lru_cache(maxsize=1)(Encoder)


def _tokenize_partition(
    definition: str, capacity: int, end_id: int, id_bytes: int, rows: Rows
) -> Rows:
    for doc_id, encoded in get_worker_encoder(definition).encode(rows):
        ids = np.frombuffer(encoded + pack("<I", end_id), "<u4").astype(
            f"<u{id_bytes}", copy=False
        )
        end_offsets = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(pairwise([0, *end_offsets])):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()
