"""Search for credentials in texts: by patterns, and by automata learned from the credentials that the patterns find."""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed; the last is for spans that only an automaton finds.
KINDS = ("assign", "access", "hex", "format")
#: At most so many labelled credentials are learned from.
SAMPLE = 5000
#: At most so many ordinary strings are learned from, and of each the first characters up to this number.
ORDINARY_SAMPLE = 5000
ORDINARY_CHARS = 100
#: A learned span has at least so many characters.
MIN_FORMAT_CHARS = 20
#: Share of the ordinary strings held out that score no higher than the threshold. The others may be unlabelled credentials.
QUANTILE = 0.95
#: Confidence of the test that keeps two states apart.
ALPHA = 0.05

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % MIN_FORMAT_CHARS)
_WORD = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

Span = tuple[int, int, int]  # start, place in KINDS, end


def pattern_spans(text: str, runs: Sequence[re.Match]) -> list[tuple[Span, str]]:
    """Spans of the three patterns with their secret part; `runs` are the text's long runs of credential characters.

    An assigned value has 6 characters or more, an access key 20, a hexadecimal string 24. The latter two lie within one run.
    """
    found = []
    lower = text.lower()
    if any(x in lower for x in _NAMES):
        found = [((m.start(), 0, m.end()), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in runs:
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [((run.start() + m.start(), kind, run.start() + m.end()), m[0]) for m in pattern.finditer(run[0])]
    return sorted(found)


class FormatAutomaton:
    """A probabilistic automaton of strings, inferred from examples.

    The examples' prefix tree is walked from its root. A state merges with the first earlier one whose frequencies of endings
    and next characters, and those of all states behind them, agree within Hoeffding's bound; otherwise it stays.
    """

    def __init__(self, examples: Sequence[str], alpha: float = ALPHA):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]  # by next character; "" counts endings
        for example in examples:
            state = 0
            for c in example:
                self.count[state][c] = self.count[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][c]
            self.count[state][""] = self.count[state].get("", 0) + 1
        self.symbols = len({c for x in examples for c in x}) + 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_all()
        self.total = [sum(x.values()) for x in self.count]

    def _merge_all(self) -> None:
        kept, waiting = [0], [(0, c) for c in sorted(self.next[0])]
        while waiting:
            parent, c = waiting.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            same = next((k for k in kept if self._compatible(k, state)), None)
            if same is None:
                kept.append(state)
                waiting += [(state, c) for c in sorted(self.next[state])]
            else:
                self.next[parent][c] = same
                self._fold(same, state)
                waiting += [(k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in kept and (k, c) not in waiting]

    def _compatible(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            x, y = self.count[a], self.count[b]
            n, m = sum(x.values()), sum(y.values())
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(x.get(c, 0) / n - y.get(c, 0) / m) > limit for c in x.keys() | y.keys()):
                return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's counts to those of the states that it follows from now on."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            for c, n in self.count[b].items():
                self.count[a][c] = self.count[a].get(c, 0) + n
            for c, child in self.next[b].items():
                if c in self.next[a]:
                    pairs.append((self.next[a][c], child))
                else:
                    self.next[a][c] = child

    def score(self, text: str) -> float:
        """Mean log-likelihood of a character; one that a state has never seen counts half an example and leads to the start."""
        state, total = 0, 0.0
        for c in (*text, ""):
            total += math.log((self.count[state].get(c, 0) + 0.5) / (self.total[state] + 0.5 * self.symbols))
            state = self.next[state].get(c, 0)
        return total / (len(text) + 1)


class FormatScorer:
    """Tells credentials from ordinary strings by how much likelier their best credential format is."""

    def __init__(self, labelled: Sequence[tuple[str, str]]):
        """`labelled` are (kind, string); the kind `format` marks ordinary strings. Every fifth of those sets the threshold,
        which a few credentials among them do not lift.
        """
        by_kind = {k: sorted({x for kind, x in labelled if kind == k}) for k in KINDS}
        ordinary = by_kind.pop("format")
        self.formats = [FormatAutomaton(x) for x in by_kind.values() if x]
        self.ordinary = FormatAutomaton([x for n, x in enumerate(ordinary) if n % 5]) if len(ordinary) > 1 else None
        self.threshold = 0.0
        if self.formats and self.ordinary:
            margins = sorted(self.margin(x) for x in ordinary[::5])
            self.threshold = max(0.5, margins[int(QUANTILE * (len(margins) - 1))])

    def margin(self, text: str) -> float:
        return max(x.score(text) for x in self.formats) - self.ordinary.score(text)

    def is_credential(self, text: str) -> bool:
        return bool(self.formats and self.ordinary) and self.margin(text) > self.threshold


def _ordinary_runs(runs: Sequence[re.Match], spans: Sequence[tuple[Span, str]]) -> list[re.Match]:
    return [r for r in runs if not any(s[0] < r.end() and r.start() < s[2] for s, _ in spans)]


def learn_formats(documents: DataFrame, sample: int = SAMPLE, ordinary_sample: int = ORDINARY_SAMPLE) -> FormatScorer:
    """Learn credential formats from up to `sample` strings that the patterns find, and ordinary strings from all documents.

    Ordinary are all long runs outside the patterns' spans, and the first longer word of each document without spans. The words
    outweigh credentials that no pattern finds, where other long runs are rare. Both samples are the distinct strings with the
    smallest hashes, so they depend on the texts only.
    """
    limits = {True: ordinary_sample, False: sample}

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bool, set[tuple[int, str, str]]] = {True: set(), False: set()}
        for batch in batches:
            for text in batch["text"]:
                runs = list(_RUN.finditer(text))
                spans = pattern_spans(text, runs)
                held[False].update((zlib.crc32(secret.encode()), KINDS[s[1]], secret) for s, secret in spans)
                ordinary = [r[0][:ORDINARY_CHARS] for r in _ordinary_runs(runs, spans)]
                if not spans and (word := _WORD.search(text)):
                    ordinary.append(word[0][:ORDINARY_CHARS])
                held[True].update((zlib.crc32(x.encode()), "format", x) for x in ordinary)
            for is_ordinary, limit in limits.items():
                if len(held[is_ordinary]) > limit:
                    held[is_ordinary] = set(heapq.nsmallest(limit, held[is_ordinary]))
        yield pd.DataFrame([x for own in held.values() for x in own], columns=["place", "kind", "secret"])

    found = documents.select("text").dropna().mapInPandas(examples, "place long, kind string, secret string").distinct().checkpoint()
    rows = []
    for is_ordinary, limit in limits.items():
        rows += found.filter((F.col("kind") == "format") == is_ordinary).orderBy("place", "kind", "secret").limit(limit).collect()
    return FormatScorer([(r.kind, r.secret) for r in rows])


def find_secrets(scorer: FormatScorer, text: Column) -> Column:
    """Struct of two arrays of spans as kind:start:end, by start and kind: `base` from the patterns, and `spans` with the learned ones.

    Positions are code points, the end exclusive. Null and empty texts have no spans.
    """

    @F.pandas_udf("base array<string>, spans array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text if isinstance(text, str) else ""
            runs = list(_RUN.finditer(text))
            found = pattern_spans(text, runs)
            base = [s for s, _ in found]
            more = [(r.start(), 3, r.end()) for r in _ordinary_runs(runs, found) if scorer.is_credential(r[0])]
            rows.append(tuple([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in x] for x in (base, sorted(base + more))))
        return pd.DataFrame(rows, columns=["base", "spans"])

    return scan(text)
