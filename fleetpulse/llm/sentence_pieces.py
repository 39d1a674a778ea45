"""SentencePiece encoding with a cache, so that each distinct word is encoded only once."""

from struct import pack

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.chunks import ChunkCache, concat_bytes, map_chunks
from fleetpulse.llm.tasks import Rows

# Serialized protobuf ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that field.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# A model that round-trips this text neither collapses spaces nor normalizes Unicode.
_PROBE_TEXT = "  ﬁ  ½ \n"
_SPACE_MARK = "▁"


class SentencePieceEncoder:
    """Encodes texts as token IDs. Texts must already include the leading space the model would add."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model + _NO_LEADING_SPACE)
        self._ids = ChunkCache(self._encode, pa.large_binary())
        self._separable = self._separable_bytes().ravel()

    def encode(self, rows: Rows) -> Rows:
        """Map (key, UTF-8 text) rows to (key, token IDs packed as little-endian uint32)."""
        for key, chunks in map_chunks(rows, self._cuts, self._ids):
            yield key, concat_bytes(chunks)

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token ID."""
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(piece_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]

    def _separable_bytes(self) -> np.ndarray:
        """Build a lookup table of byte pairs that are safe to split because they are never adjacent in a piece."""
        vocab = self.spellings()
        space_mark = _SPACE_MARK.encode()
        is_lossless = (
            b"".join(vocab[piece_id] for piece_id in self._model.encode(_PROBE_TEXT))
            == _PROBE_TEXT.encode()
        )
        separable = np.full((256, 256), is_lossless)
        for piece in vocab:
            separable[list(piece[:-1]), list(piece[1:])] = False
        # Never split inside a UTF-8 character or next to a literal space mark, which is treated as a space.
        separable[:, 0x80:0xC0] = separable[space_mark[-1]] = separable[
            :, space_mark[0]
        ] = False
        # Splitting inside words would only add cache lookups.
        word_bytes = [byte for byte in range(256) if byte > 127 or chr(byte).isalnum()]
        separable[np.ix_(word_bytes, word_bytes)] = False
        return separable

    def _cuts(self, byte_values: np.ndarray) -> np.ndarray:
        return self._separable.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )

    def _encode(self, chunk: bytes) -> bytes:
        ids = self._model.encode(chunk.decode())
        return pack(f"<{len(ids)}I", *ids)
