"""Locate and parse pretrained tokenizer files."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Protobuf field numbers of the SentencePiece model and piece messages, followed by two piece types.
_PIECES_FIELD_NUMBER = 1
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _BYTE = 1, 6
# Protobuf wire types.
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class UnigramVocabulary:
    """A unigram vocabulary of scored pieces, in which ``▁`` represents a space.

    Attributes:
        pieces: The text and score of each piece.
        byte_fallback: Whether an unknown character is encoded as one token per UTF-8 byte. If false,
            consecutive unknown characters become a single token.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> "UnigramVocabulary":
        """Load the normal pieces of a ``.model`` file. Control pieces are skipped, as they never match text."""
        fields = _iter_protobuf_fields(Path(path).read_bytes())
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES_FIELD_NUMBER
        ]
        scored_pieces = tuple(
            (piece[_TEXT].decode(), struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0])
            for piece in pieces
            if piece.get(_KIND, _NORMAL) == _NORMAL
        )
        return cls(scored_pieces, any(piece.get(_KIND) == _BYTE for piece in pieces))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_FIXED_BYTES[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 128:
        value = value | (message[pos] - 128) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
