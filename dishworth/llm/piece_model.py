"""Parser for SentencePiece model files, which contain a single protobuf message."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# The symbol that represents a space inside a piece.
SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class Piece:
    text: str
    score: float = 0.0
    kind: int = NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by token ID, with its normalization and tokenization settings."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    adds_space: bool = True
    trims_spaces: bool = False
    character_map: bytes = b""

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that uses the space symbol as a word prefix."""
        fields = list(_iter_proto_fields(content))
        pieces = tuple(
            _parse_piece(dict(_iter_proto_fields(value)))
            for number, value in fields
            if number == 1
        )
        trainer_spec = _parse_settings(fields, 2)
        normalizer_spec = _parse_settings(fields, 3)
        model_type = trainer_spec.get(3, UNIGRAM)
        space_as_suffix = trainer_spec.get(24, False)
        character_map = normalizer_spec.get(2, b"")
        escapes_spaces = normalizer_spec.get(5, True)

        piece_types = [piece.kind for piece in pieces]
        if UNKNOWN not in piece_types or piece_types.count(BYTE) not in (0, 256):
            raise ValueError(
                "a model needs an unknown piece, and byte fallback needs all bytes"
            )
        if model_type not in (UNIGRAM, BPE) or UNUSED in piece_types:
            raise ValueError(
                "only unigram and BPE models without unused pieces are read"
            )
        if space_as_suffix or not escapes_spaces:
            raise ValueError("the pieces must mark the starts of words")
        adds_space, trims_spaces = (
            bool(normalizer_spec.get(number, True)) for number in (3, 4)
        )
        return cls(pieces, model_type == BPE, adds_space, trims_spaces, character_map)


def _parse_settings(fields: list[tuple[int, int | bytes]], field_number: int) -> dict:
    """Parse a nested message, merging repeated occurrences so later values take precedence."""
    return dict(
        _iter_proto_fields(
            b"".join(value for number, value in fields if number == field_number)
        )
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, fields.get(3, NORMAL))


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field's number and value: an integer for varints, otherwise bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_length = 8 if wire_type == 1 else 4
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (fixed_length, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("this is not a SentencePiece model")
