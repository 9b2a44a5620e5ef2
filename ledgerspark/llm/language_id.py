"""Language identification of texts that may mix languages, by expectation-maximisation over n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes in a gram, and the table that grams are hashed into.
GRAM_BYTES = 4
BUCKETS = 1 << 16
#: Texts are worked through in groups of about so many bytes.
CHUNK_BYTES = 1 << 21
ROUNDS = 8
#: What a further language costs, in units of half the logarithm of the number of words.
PENALTY = 4.0

_SPACES = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


class LanguageModel(NamedTuple):
    """log P(gram | language), a row for each language."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray


def _prepared(text: str) -> bytes:
    """Lower-case UTF-8 with a blank for all ASCII characters but letters, and blanks around."""
    return b" " + text.lower().encode().translate(_SPACES) + b" " * GRAM_BYTES


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the gram that starts at each byte but the last three; 0 for blanks only."""
    wide = data.astype(np.uint32)
    packed = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    hashed = (packed * np.uint32(2654435761)) >> np.uint32(16)
    return np.where(packed == 0x20202020, 0, np.maximum(hashed, 1)).astype(np.int64)


def _chunks(texts: Sequence[str]) -> Iterator[tuple[slice, list[bytes]]]:
    """Prepared texts in groups of limited size; a longer text is a group of its own."""
    start, size, held = 0, 0, []
    for n, text in enumerate(texts):
        held.append(_prepared(text))
        size += len(held[-1])
        if size >= CHUNK_BYTES or n == len(texts) - 1:
            yield slice(start, n + 1), held
            start, size, held = n + 1, 0, []


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of every text by its label; `labelled` has text and lang.

    Rows with a null text or label teach nothing. The model has one row of BUCKETS numbers for each label.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, held in _chunks(texts.tolist()):
                    own += np.bincount(_grams(np.frombuffer(b"".join(held), np.uint8)), minlength=BUCKETS)
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    rows = labelled.select("text", "lang").dropna().mapInPandas(count, "lang string, bucket int, n long")
    counts = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((len(languages), BUCKETS))
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"].to_numpy(int)] = counts["n"]
    table[:, 0] = 0
    table = np.log((table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    table[:, 0] = 0  # blanks tell nothing
    return LanguageModel(languages, table.astype(np.float32))


def _word_likelihoods(model: LanguageModel, held: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """P(word | language) over its largest value, the logarithm of that value, and each text's first word."""
    data = np.frombuffer(b"".join(held), np.uint8)
    grams = _grams(data)
    blank = data[: len(grams)] == 32
    # A word starts with the blank in front of it. Each text starts with one, so that no word spans two texts.
    words = np.flatnonzero(blank & ~(data[1 : len(grams) + 1] == 32))
    ends = np.cumsum([len(x) for x in held])
    firsts = np.searchsorted(words, np.r_[0, ends[:-1]])
    if not len(words):
        return np.zeros((0, len(model.languages))), np.zeros(0), firsts
    # Every byte is in GRAM_BYTES grams: without the division it would count as often.
    logs = np.stack([np.add.reduceat(row[grams], words) for row in model.log_likelihood], axis=1) / GRAM_BYTES
    top = logs.max(axis=1)
    return np.exp(logs - top[:, None]), top, firsts


def _fit(likelihood: np.ndarray, start: np.ndarray, firsts: np.ndarray, of: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of all texts' language shares at once: the shares, and each text's log-likelihood."""
    shares = start
    for _ in range(ROUNDS):
        joint = likelihood * shares[of]
        joint /= joint.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(joint, firsts, axis=0) / sizes[:, None]
    return shares, np.add.reduceat(np.log((likelihood * shares[of]).sum(axis=1) + 1e-30), firsts)


def mixtures(model: LanguageModel, texts: Sequence[str]) -> np.ndarray:
    """Each text's share of words in each language; a row of zeros for a text without letters."""
    found = np.zeros((len(texts), len(model.languages)))
    if not model.languages:
        return found
    for rows, held in _chunks(texts):
        likelihood, _, firsts = _word_likelihoods(model, held)
        sizes = np.diff(np.r_[firsts, len(likelihood)])
        full = np.flatnonzero(sizes)
        if not len(full):
            continue
        firsts, sizes = firsts[full], sizes[full]
        of = np.repeat(np.arange(len(full)), sizes)
        shares, _ = _fit(likelihood, np.full((len(full), len(model.languages)), 1 / len(model.languages)), firsts, of, sizes)
        ranks = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
        best, best_score = np.zeros_like(shares), np.full(len(full), -np.inf)
        for count in range(1, len(model.languages) + 1):
            penalty = PENALTY * count * np.log(sizes + 1) / 2
            if (best_score >= -penalty).all():  # no log-likelihood is above 0, so more languages cannot score better
                break
            chosen = np.where(ranks < count, np.maximum(shares, 1e-3), 0)
            chosen, score = _fit(likelihood, chosen / chosen.sum(axis=1, keepdims=True), firsts, of, sizes)
            score = score - penalty
            better = score > best_score
            best[better], best_score[better] = chosen[better], score[better]
        found[np.arange(rows.start, rows.stop)[full]] = best
    return found


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct of lang (the language of most words), score (its share of them) and languages (all that were selected).

    A text that is null or has no letter gets `und`, score 0 and no languages, and so does every text if nothing was learned.
    Ties go to the language that sorts first.
    """

    @F.pandas_udf("lang string, score double, languages array<string>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        plain = [x if isinstance(x, str) and any(map(str.isalpha, x)) else "" for x in texts]
        shares = mixtures(model, plain)
        rows = []
        for text, own in zip(plain, shares, strict=True):
            if not text or not len(own):
                rows.append((UNDETERMINED, 0.0, []))
                continue
            best = int(own.argmax())
            rows.append((model.languages[best], min(1.0, float(own[best])), [x for x, s in zip(model.languages, own, strict=True) if s > 0]))
        return pd.DataFrame(rows, columns=["lang", "score", "languages"])

    return judge.asNondeterministic()(text)  # else a filter on the result would compute it a second time
