"""Parse a SentencePiece model file and rebuild it from ``tokenizers`` library components."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec, NormalizerSpec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Map each protobuf field number to its values: ints for varints, bytes otherwise."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            (value,), pos = struct.unpack_from(f"{size}s", message, pos), pos + size
        fields[field_number].append(value)
    return fields


def _parse_settings(*messages: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(b"".join(messages)).items()
    }


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the model is its token id."""

    text: str
    score: float
    kind: int


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_settings(message)
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding/decoding settings of a unigram or BPE model."""

    serialised: bytes
    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a ``.model`` file's bytes. Raise ``ValueError`` if it is invalid or unsupported."""
        try:
            model_fields = _parse_proto_fields(model_bytes)
            pieces = list(map(_parse_piece, model_fields[_PIECES]))
            trainer_spec = _parse_settings(*model_fields[_TRAINER])
            normaliser_spec = _parse_settings(*model_fields[_NORMALISER])
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        algorithm = trainer_spec.get(_ALGORITHM, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE) or all(
            piece.kind != UNKNOWN for piece in pieces
        ):
            raise ValueError("not a unigram or BPE model with a piece for the unknown")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normaliser_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("only models that mark the start of a word are supported")
        return cls(
            model_bytes,
            pieces,
            algorithm,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        """The token id used for out-of-vocabulary text."""
        return next(
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )

    def seams(self) -> np.ndarray:
        """Return a 256x256 mask of byte pairs that always span a token boundary in normalised text.

        A pair qualifies if its second byte starts a character and no piece contains the pair.
        Without byte fallback, consecutive unknown characters are fused into one token, so only a
        space guarantees a boundary.
        """
        piece_texts = (
            text for text, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED)
        )
        encoded = (text.replace(SPACE_MARKER, " ").encode() for text in piece_texts)
        data = np.frombuffer(b"\xff".join(encoded), np.uint8)
        byte_values = np.arange(256)
        is_char_start = byte_values >> 6 != 0b10
        is_boundary = np.tile(
            is_char_start if self.byte_fallback else byte_values == ord(" "), (256, 1)
        )
        is_boundary[data[:-1], data[1:]] = False
        return is_boundary

    def normaliser(self) -> Callable[[str], str]:
        """Return a function that applies the character map, whitespace rules and dummy prefix.

        Models with a character map use SentencePiece's own normaliser. ``tokenizers`` applies the
        map per grapheme rather than by longest match, which drops accents and splits syllables.
        """
        if self.character_map:
            return self.original().normalize
        steps = []
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps).normalize_str

    def _segmenter(self, tokens: list[str]) -> models.Model:
        if self.algorithm == UNIGRAM:
            scored_vocab = [
                (token, piece.score)
                for token, piece in zip(tokens, self.pieces, strict=True)
            ]
            return models.Unigram(scored_vocab, self.unknown_id, self.byte_fallback)
        # The file stores no merges. Any two pieces that form a third are one, highest score first.
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split_at], text[split_at:])
            for text in sorted(scores, key=scores.get, reverse=True)
            for split_at in reversed(range(1, len(text)))
            if text[:split_at] in scores and text[split_at:] in scores
        ]
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        unk_options = {
            "unk_token": tokens[self.unknown_id],
            "byte_fallback": self.byte_fallback,
        }
        return models.BPE(vocab, merges, cache_capacity=0, fuse_unk=True, **unk_options)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes and decodes already normalised text."""
        # Pre-tokenized text has no spaces, so a token that contains one can never match.
        tokens = [
            {
                CONTROL: f" {text}",
                UNUSED: f" {text}",
                UNKNOWN: self.unknown_surface,
            }.get(kind, text)
            for text, _, kind in self.pieces
        ]
        tokenizer = Tokenizer(self._segmenter(tokens))
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            byte_token_pattern = Regex("<(?=0x[0-9A-F]{2}>)")
            steps.append(
                pre_tokenizers.Split(byte_token_pattern, "merged_with_previous")
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
            ]
        )
        user_defined_tokens = (
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        )
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_defined_tokens]
        )
        return tokenizer

    def original(self, normalising: bool = True) -> SentencePieceProcessor:
        """Return the reference SentencePiece processor, optionally with normalisation disabled."""
        # Fields appended to a protobuf message override the earlier ones.
        identity_spec = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
        )
        override = (
            b""
            if normalising
            else bytes([_NORMALISER << 3 | 2, len(identity_spec)]) + identity_spec
        )
        return SentencePieceProcessor(model_proto=self.serialised + override)
