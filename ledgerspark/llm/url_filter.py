"""Block and allow rules for urls, all matched at once by a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """`verdict` for the pages of a host and all its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> tuple[str, str]:
        return f"{self.name}*", f"*.{self.name}*"


def canonical_host(url: Column) -> Column:
    """What follows the first :// up to / ? # or the end, A-Z in lower case; empty for null or no ://."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def canonical_path(url: Column) -> Column:
    """What follows the host up to ? # or the end; empty for null or no ://."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


class GlobSet:
    """Many globs in one Shift-And automaton.

    Each glob takes a run of bits, one for each character matched so far; the masks span as many 64-bit words as all
    globs need. In a glob ? is any byte and * any run, which before the first / stays within the host. All other
    characters stand for themselves.
    """

    def __init__(self, globs: Sequence[str]):
        plans = [self._plan(g.encode()) for g in globs]
        bits = sum(len(steps) + 1 for steps, _ in plans)
        self.words = max(1, -(-bits // _WORD))
        step, stay = np.zeros((256, self.words * _WORD), bool), np.zeros((256, self.words * _WORD), bool)
        first, last, at = [], [], 0
        for steps, loops in plans:
            first.append(at)
            for n, chars in enumerate(steps):
                step[list(chars), at + n + 1] = True
            for n, chars in loops.items():
                stay[list(chars), at + n] = True
            at += len(steps) + 1
            last.append(at - 1)
        self.last = np.array(last, np.int64)
        self.step, self.stay = self._pack(step), self._pack(stay)
        marks = np.zeros((2, self.words * _WORD), bool)
        marks[0, first] = marks[1, last] = True
        self.start, ends = self._pack(marks)
        self.settled = np.bitwise_and.reduce(self.stay, axis=0) & ends

    @staticmethod
    def _plan(glob: bytes) -> tuple[list[set[int]], dict[int, set[int]]]:
        """The bytes that each position takes, and those that each state may pass over."""
        every = set(range(256))
        steps, loops, in_host = [], {}, True
        for c in glob:
            in_host &= c != ord("/")
            if c == ord("*"):
                loops[len(steps)] = every - {ord("/")} if in_host else every
            else:
                steps.append(every if c == ord("?") else {c})
        return steps, loops

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row for each text, a column for each glob: does it fit the whole text?"""
        sizes = np.array([len(x) for x in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.tile(self.start, (len(texts), 1))
        starts = np.cumsum(sizes) - sizes
        active, at = order[sizes[order] > 0], 0
        while len(active):
            old, chars = state[active], data[starts[active] + at]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(_WORD - 1)
            new = moved & self.step[chars] | old & self.stay[chars]
            state[active] = new
            at += 1
            # A text is done at its end, or when only final states are left that any further byte keeps.
            active = active[(sizes[active] > at) & (new & ~self.settled).any(axis=1)]
        return (state[:, self.last // _WORD] >> (self.last % _WORD).astype(np.uint64) & np.uint64(1)).astype(bool)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Add host, path, rule (its name; null if none fits) and verdict to `pages`, by the column url.

    Of the rules that fit, the longest decides, and of equally long ones the first. A url without a fitting rule, also null
    or without ://, gets `default`. Columns of the added names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    globs = GlobSet([g for r in ranked for g in r.globs()])

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        fits = globs.match([x.encode() for x in host + path]).reshape(len(host), len(ranked), 2).any(axis=2)
        best = np.where(fits.any(axis=1), fits.argmax(axis=1), -1) if ranked else np.full(len(host), -1)
        return pd.DataFrame([(ranked[i].name, ranked[i].verdict) if i >= 0 else (None, default) for i in best], columns=["rule", "verdict"])

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, canonical_host(F.col("url")).alias("host"), canonical_path(F.col("url")).alias("path"))
    return parts.withColumn("verdict", judge("host", "path")).select(*kept, "host", "path", "verdict.rule", "verdict.verdict")
