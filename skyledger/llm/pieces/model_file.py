"""Read and override the normalisation settings in a SentencePiece model file."""

from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and a piece type enum value from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_VARINT = 0
_LENGTH_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


@dataclass(frozen=True)
class NormalizerSpec:
    """Normalisation settings applied before tokenisation. The defaults leave text unchanged."""

    character_map: bytes = b""
    dummy_space: bool = False
    squeeze_spaces: bool = False
    escape_spaces: bool = False
    space_as_suffix: bool = False
    protected: tuple[bytes, ...] = ()


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            is_delimited = tag & 7 == _LENGTH_DELIMITED
            size, pos = (
                _read_varint(message, pos)
                if is_delimited
                else (_FIXED_BYTES[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: bool | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | _LENGTH_DELIMITED)
            + _encode_varint(len(value))
            + value
        )
    return _encode_varint(field_number << 3 | _VARINT) + _encode_varint(value)


def read_normalizer(model: bytes) -> NormalizerSpec:
    """Parse a model's normalisation settings and the user-defined pieces exempt from them."""
    specs = {_TRAINER: {}, _NORMALIZER: {}}
    user_defined_pieces = []
    for field_number, message in _fields(model):
        if field_number in specs:
            specs[field_number].update(_fields(message))
        elif field_number == _PIECE:
            piece = dict(_fields(message))
            if piece.get(_PIECE_TYPE) == _USER_DEFINED:
                user_defined_pieces.append(piece[_PIECE_TEXT])
    normalizer_fields = specs[_NORMALIZER]
    return NormalizerSpec(
        character_map=normalizer_fields.get(_CHARACTER_MAP, b""),
        dummy_space=bool(normalizer_fields.get(_DUMMY_SPACE, True)),
        squeeze_spaces=bool(normalizer_fields.get(_SQUEEZE_SPACES, True)),
        escape_spaces=bool(normalizer_fields.get(_ESCAPE_SPACES, True)),
        space_as_suffix=bool(specs[_TRAINER].get(_SPACE_AS_SUFFIX, False)),
        protected=tuple(user_defined_pieces),
    )


def with_normalizer(model: bytes, spec: NormalizerSpec) -> bytes:
    """Return the model with the same vocabulary and the normalisation settings from `spec`.

    The new fields are appended, since protobuf uses the last value it reads for a field.
    """
    normalizer_fields = (
        _encode_field(_CHARACTER_MAP, spec.character_map)
        + _encode_field(_DUMMY_SPACE, spec.dummy_space)
        + _encode_field(_SQUEEZE_SPACES, spec.squeeze_spaces)
        + _encode_field(_ESCAPE_SPACES, spec.escape_spaces)
    )
    trainer_fields = _encode_field(_SPACE_AS_SUFFIX, spec.space_as_suffix)
    return (
        model
        + _encode_field(_TRAINER, trainer_fields)
        + _encode_field(_NORMALIZER, normalizer_fields)
    )
