"""SentencePiece encoding and decoding: one pass of an Aho-Corasick automaton over the pieces finds the model's own segmentation.

At each position the output links name the pieces that end there. For a unigram model the best sum of scores is relaxed over them. For a
merge (BPE) model, whose scores are only the order of its merges, the piece is taken that the merges would leave beside the last piece
before it; there is exactly one.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
#: An unknown character scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: A worker that remembers the ids of more chunks than this forgets them all; so with pairs of pieces.
REMEMBERED = 1 << 19
LONG_CHUNK = 100


class Merges:
    """Which pieces of a merge model can stand side by side.

    Pieces are known by their place in the order of merges, with single characters, which are there from the start, before all others.
    """

    def __init__(self, scores: dict[str, float]):
        self.pieces = sorted(scores, key=lambda p: (len(p) > 1, -scores[p]))
        self.place = {p: n for n, p in enumerate(self.pieces)}
        self.halves: list[tuple[int, int] | None] = []
        for n, piece in enumerate(self.pieces):
            cuts = ((self.place.get(piece[:i], n), self.place.get(piece[i:], n)) for i in range(1, len(piece)))
            self.halves.append(next((cut for cut in cuts if max(cut) < n and self._apart(*cut, n)), None))
        self.known: dict[int, bool] = {}

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether the two pieces at a boundary never merge before `until`.

        Their own merges are undone from the last one back. At each step the two halves that then met at the boundary must not have had
        an earlier merge than the one undone; of equal merges the left one goes first.
        """
        while True:
            joined = self.place.get(self.pieces[left] + self.pieces[right])
            if joined is not None and joined < until:
                return False
            halves = self.halves[left], self.halves[right]
            if halves[0] and (left > right or not halves[1]):
                left, until = halves[0][1], left
            elif halves[1]:
                right, until = halves[1][0], right + 1
            else:
                return True

    def learn(self, left: int, right: int) -> bool:
        """Whether two pieces can stand side by side; `known` then holds it under left * number of pieces + right."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = self.known[left * len(self.pieces) + right] = self._apart(left, right, len(self.pieces))
        return found


class PieceCoder:
    """Encodes with the vocabulary and scores of a SentencePiece model (its serialised bytes); decoding gives back the exact text.

    A text is encoded with a blank in front. Blanks become the mark ▁; a ▁ of the text itself and characters that no piece
    holds are encoded as bytes. The model needs byte pieces for that.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        names = [vocabulary.id_to_piece(i) for i in ids]
        special = [vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i) for i in ids]
        self.bytes = {int(names[i][3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so texts could not be given back")
        pieces = {names[i]: i for i in ids if not special[i]}
        self.scores = {x: vocabulary.get_score(i) for x, i in pieces.items()}
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.merges = None
        if model_format.ModelProto.FromString(model).trainer_spec.model_type == model_format.TrainerSpec.BPE:
            self.merges = Merges(self.scores)
            self.ids = [pieces[p] for p in self.merges.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in pieces.items():
            self.automaton.add_word(piece, (len(piece), self.scores[piece], self.merges.place[piece] if self.merges else i))
        self.automaton.make_automaton()
        self.out = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.out[i] = bytes([value])
        self.chunks = self._chunk_pattern(self.scores)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _chunk_pattern(pieces: dict[str, float]) -> re.Pattern[str]:
        """Cuts a text where no piece can reach across, so that chunks can be encoded, and remembered, one by one."""
        alone = SPACE + "".join(c for c in "\n" if not any(c in p and len(p) > 1 for p in pieces))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            return re.compile(f"{SPACE}|[^{SPACE}]+")
        return re.compile(f"[{alone}]| +[^ {alone}]*|[^ {alone}]+")

    def piece_ids(self, chunk: str) -> list[int]:
        if chunk == SPACE:
            return [self.bytes[b] for b in SPACE.encode()]
        return self.merged_pieces(chunk) if self.merges else self.best_pieces(chunk)

    def merged_pieces(self, chunk: str) -> list[int]:
        """Ids of the pieces that the model's merges leave."""
        text, known, total = chunk.replace(" ", SPACE), self.merges.known.get, len(self.merges.pieces)
        last = [-1] * (len(text) + 1)  # the piece that ends at each position; none where a character is no piece
        for end, (length, _, piece) in self.automaton.iter(text):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                if before >= 0:
                    fits = known(before * total + piece)
                    if fits is None:
                        fits = self.merges.learn(before, piece)
                    if not fits:
                        continue
                last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            ids.extend([self.ids[piece]] if piece >= 0 else [self.bytes[b] for b in reversed(text[at - 1].encode())])
            at -= len(self.merges.pieces[piece]) if piece >= 0 else 1
        return ids[::-1]

    def best_pieces(self, chunk: str) -> list[int]:
        """Ids of the pieces with the largest sum of scores; on ties the longest last piece wins."""
        text = chunk.replace(" ", SPACE)
        best, back = [0.0] + [-np.inf] * len(text), [(0, -1)] * (len(text) + 1)
        closed = 0

        def close(until: int) -> None:
            """Let characters without a piece of their own stand for themselves, up to a position whose matches are all in."""
            nonlocal closed
            while closed < until:
                closed += 1
                if text[closed - 1] not in self.scores and best[closed - 1] + self.unknown > best[closed]:
                    best[closed], back[closed] = best[closed - 1] + self.unknown, (1, -1)

        for end, (length, score, piece) in self.automaton.iter(text):
            if closed < end:
                close(end)
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], back[end + 1] = total, (length, piece)
        close(len(text))
        ids, at = [], len(text)
        while at:
            length, piece = back[at]
            ids.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[at - 1].encode())])
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {}
        chunks = self.chunks.findall(" " + text)
        new = [x for x in set(chunks) if x not in self.known]
        for chunk in new:
            self.known[chunk] = array("i", self.piece_ids(chunk)).tobytes()
        found = np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32)
        for chunk in new:
            if len(chunk) >= LONG_CHUNK:
                del self.known[chunk]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of any ids; control pieces are left out, and bytes that are no UTF-8 are replaced by U+FFFD."""
        return b"".join(map(self.out.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def shared_coder(model: bytes) -> PieceCoder:
    """A worker keeps the coder, and the chunks it has seen, from task to task."""
    return PieceCoder(model)


def load_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file, read here and sent to the workers: a vocabulary has a fixed size."""
    return Path(path).read_bytes()


def encode(model: bytes, text: Column) -> Column:
    """Piece ids of a text; null for null, and for an empty text the one blank in front."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        coder = shared_coder(model)
        return pd.Series([coder.encode(x) if isinstance(x, str) else None for x in texts], dtype=object)

    return ids.asNondeterministic()(text)  # or Spark would encode a text again for each use of its ids


def decode(model: bytes, ids: Column) -> Column:
    """The text of piece ids; null for null."""

    @F.pandas_udf("string")
    def texts(rows: pd.Series) -> pd.Series:
        coder = shared_coder(model)
        return pd.Series([None if x is None else coder.decode(np.asarray(x)) for x in rows], dtype=object)

    return texts(ids)
