"""Byte-level BPE encoding and decoding, by a SentencePiece model made directly from a vocabulary of byte strings and ranks."""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

#: Cuts a text into contractions, words, numbers, other signs and white space; no token reaches across.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the character at this place + b: the pieces of a SentencePiece model are text, and these are no white space.
FIRST_CHARACTER = 0x4E00
BYTE_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}
UNKNOWN = "<unk>"
WHITE_BEFORE_BLANK = re.compile(r"\s ")
CHUNK_START = re.compile(r"(?<!\s)(?= )")
#: A worker that remembers the ids of more chunks than this forgets them all; long chunks it never remembers.
REMEMBERED = 1 << 19
LONG_CHUNK = 100


def piece_text(token: bytes) -> str:
    """A byte string as text, one character for each byte."""
    return token.decode("latin-1").translate(BYTE_CHARACTERS)


def vocabulary_from_ranks(lines: bytes) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line), in the order of their ranks.

    Ranks have to run from 0 without a gap, and each single byte has to be a token, so that any text can be encoded.
    """
    tokens = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines.splitlines() if line.strip())}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("the ranks do not run from 0 without a gap")
    if len({t for t in tokens.values() if len(t) == 1}) < 256:
        raise ValueError("some single bytes are no token, so not every text could be encoded")
    return [tokens[i] for i in range(len(tokens))]


def merge_model(vocabulary: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks.

    A piece scores minus its rank, so the model merges the pair with the lowest rank first. It leaves the text as it is.
    """
    model = model_format.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=piece_text(token), score=-rank, type=model_format.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece=UNKNOWN, score=0, type=model_format.ModelProto.SentencePiece.UNKNOWN)  # each model must have one
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class BytePairCoder:
    """Encodes whole texts; decoding gives back the exact bytes."""

    def __init__(self, ranks: bytes):
        self.tokens = vocabulary_from_ranks(ranks)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=merge_model(self.tokens))
        self.ranks = {t: i for i, t in enumerate(self.tokens)}
        self.parts = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The text cut before each blank that follows no white space. No part of the split pattern reaches across."""
        if WHITE_BEFORE_BLANK.search(text):
            return CHUNK_START.split(text)
        first, *rest = text.split(" ")
        return [first, *(" " + x for x in rest)]

    def _merge(self, chunks: list[str]) -> None:
        """Find the ids of chunks: a part that is a token is that token, and the model merges the other ones."""
        cut = [[x.encode() for x in self.parts.findall(c)] for c in chunks]
        merged = [x for x in {x for parts in cut for x in parts} if x not in self.ranks]
        ids = {x: [self.ranks[x]] for parts in cut for x in parts if x in self.ranks}
        ids.update(zip(merged, self.model.encode([piece_text(x) for x in merged], num_threads=1)))
        for chunk, parts in zip(chunks, cut):
            self.known[chunk] = array("I", [i for x in parts for i in ids[x]]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text one after the other, each as a little-endian unsigned 32-bit integer."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        cut = [self.chunks(x) for x in texts]
        new = [x for x in set().union(*cut) if x not in self.known]
        self._merge(new)
        found = [b"".join(map(self.known.__getitem__, x)) for x in cut]
        for chunk in new:
            if len(chunk) >= LONG_CHUNK:
                del self.known[chunk]
        return found

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _shared_coder(ranks: bytes) -> BytePairCoder:
    """A worker keeps the coder, and the chunks it has seen, from task to task."""
    return BytePairCoder(ranks)


def encode(ranks: bytes, text: Column) -> Column:
    """Token ids of each whole text as binary, 4 bytes each as in flat token files; null for null, and no ids for an empty text.

    Strings that look like special tokens are ordinary text. Not deterministic for Spark, so that it encodes a text once
    however often its ids are used.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        given = texts.notna().to_numpy()
        found = iter(_shared_coder(ranks).encode(texts[given].tolist()))
        return pd.Series([next(found) if x else None for x in given], dtype=object)

    return ids.asNondeterministic()(text)


def decode(ranks: bytes, ids: Column) -> Column:
    """The bytes that token ids stand for; null for null. All ids of a text give its UTF-8, some of them may give a part of a character."""

    @F.pandas_udf("binary")
    def texts(rows: pd.Series) -> pd.Series:
        coder = _shared_coder(ranks)
        return pd.Series([None if x is None else coder.decode(x) for x in rows], dtype=object)

    return texts(ids)
