"""Toxic spans by a linear-chain conditional random field.

The chain tags every word as clean or toxic from features of its spelling and from its
neighbours' tags.  It learns from labelled words: those that appear in documents marked toxic
far more often than chance allows.  Forward-backward passes give each word's probability; the
strongest one decides a document's score, and the probable words are its offending spans.
"""

from __future__ import annotations

import itertools
import math
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")


def _features(word: str, size: int) -> list[int]:
    """Hashed spelling features: the word itself and its letter triples, ends marked."""
    marked = f"<{word}>"
    return [zlib.crc32(x.encode("utf-8", "replace")) % size for x in
            (marked, *{marked[i:i + 3] + "_" for i in range(len(marked) - 2)})]


class ToxicChain:
    """Two-tag chain: spelling weights for the toxic tag, and log-odds of moving between tags."""

    CONTEXT, CORE, FORCED = 16, 112, -60.0

    def __init__(self, size: int = 1 << 16):
        self.weights, self.size = np.zeros(size), size
        self.level, self.moves = -4.0, np.zeros(4)  # clean-clean, clean-toxic, toxic-clean, toxic-toxic
        self.if_toxic, self.if_clean = 1.0, 0.0
        self.known: dict[str, float] = {}

    def strengths(self, words: list[str]) -> np.ndarray:
        """Log-odds of the toxic tag by spelling alone."""
        known = self.known
        if len(known) > 400_000:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self.level + float(self.weights[_features(w, self.size)].sum())
        return np.fromiter(map(known.__getitem__, words), float, len(words))

    def marginals(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic tag, and of each pair of tags with the word before.

        The chain is cut into stretches that are worked off side by side; each starts and ends
        some words early and late, where its neighbours' influence has faded.
        """
        n, side, core = len(odds), self.CONTEXT, self.CORE
        rows = -(-n // core)
        padded = np.full(rows * core + 2 * side, self.FORCED)
        padded[side:side + n] = odds
        x = np.exp(np.clip(np.lib.stride_tricks.sliding_window_view(padded, core + 2 * side)[::core].T, -60, 60))
        cc, ct, tc, tt = np.exp(self.moves)
        ahead, back = np.empty_like(x), np.ones_like(x)
        ahead[0] = x[0]
        for t in range(1, len(x)):
            ahead[t] = x[t] * (ct + ahead[t - 1] * tt) / (cc + ahead[t - 1] * tc)
        for t in range(len(x) - 2, -1, -1):
            later = x[t + 1] * back[t + 1]
            back[t] = (tc + tt * later) / (cc + ct * later)
        both = ahead * back
        toxic = (both / (1 + both))[side:side + core].T.ravel()[:n]
        before, later = ahead[side - 1:side + core - 1], (x * back)[side:side + core]
        pairs = np.stack([np.broadcast_to(cc, before.shape), ct * later, tc * before, tt * before * later])
        pairs = (pairs / pairs.sum(0)).transpose(0, 2, 1).reshape(4, -1)[:, :n]
        return toxic, pairs

    def fit(self, names: list[str], texts: list[np.ndarray], bad: np.ndarray, steps: int = 60, rate: float = 0.3,
            block: int = 1 << 17) -> None:
        """Maximise the likelihood of the tags of labelled words by AdaGrad.

        ``texts`` hold numbers of ``names``, of which the first is empty and starts every text;
        ``bad`` marks the toxic ones.  Some ``block`` words are worked off at a time.
        """
        parts = [_features(w, self.size) if w else [] for w in names]
        flat, owner = np.concatenate([np.array(p, np.int32) for p in parts]), np.repeat(np.arange(len(parts)), list(map(len, parts)))
        ends = np.cumsum([len(t) for t in texts])
        blocks = [np.concatenate(texts[a:b]) for a, b in itertools.pairwise(
            np.unique([0, *np.searchsorted(ends, np.arange(block, ends[-1], block)), len(texts)]))]
        # How often each pair of tags follows one another, and how often each name is toxic.
        moved, tagged = np.zeros(4), np.zeros(len(names))
        for ids in blocks:
            tags = bad[ids].astype(int)
            moved += np.bincount(2 * np.concatenate([[0], tags[:-1]]) + tags, minlength=4)
            tagged += np.bincount(ids, tags, len(names))
        squares = [np.full(self.size, 1e-6), 1e-6, np.full(4, 1e-6)]
        for _ in range(steps):
            by_name = self.level + np.bincount(owner, self.weights[flat], len(parts))
            by_name[0] = self.FORCED
            error, moves = tagged.copy(), moved.copy()
            for ids in blocks:
                toxic, pairs = self.marginals(by_name[ids])
                error -= np.bincount(ids, toxic, len(names))
                moves -= pairs.sum(1)
            error[0] = 0
            gradients = [np.bincount(flat, error[owner], self.size) - 0.01 * self.weights, error.sum(),
                         moves - 0.01 * self.moves]
            for i, g in enumerate(gradients):
                squares[i] = squares[i] + g * g
            change = [rate * g / np.sqrt(s) for g, s in zip(gradients, squares, strict=True)]
            self.weights += change[0]
            self.level += float(change[1])
            self.moves += change[2]
        self.known.clear()

    def tag(self, texts: list[str | None]) -> list[np.ndarray]:
        """Probability of the toxic tag for each word of each text."""
        words, ends = [], []
        for t in texts:
            words += ["", *LETTERS.findall(t.lower() if t else "")]
            ends.append(len(words))
        if not words:
            return []
        self.known[""] = self.FORCED
        odds = self.strengths(words)
        return np.split(self.marginals(odds)[0], ends[:-1])


def _labelled_words(texts: list[np.ndarray], toxic: np.ndarray, names: int) -> np.ndarray:
    """Marks words of which most documents are toxic, too many for chance among so many words."""
    base = min(0.5, max(toxic.mean(), 1e-3))
    every, bad = np.zeros(names), np.zeros(names)
    for words, label in zip(texts, toxic, strict=True):
        once = np.unique(words)
        every[once] += 1
        bad[once] += label > 0
    found = (bad >= math.log(100 * names) / math.log(1 / base)) & (bad >= 0.7 * every)
    found[0] = False
    return found


def train(docs: DataFrame, labels: DataFrame, text_column: str, id_column: str, toxic: str,
          documents: int = 8000, characters: int = 20_000) -> ToxicChain:
    """Fit a chain to at most ``documents`` labelled rows, chosen by a hash of the id.

    ``labels`` has the id and a 0/1 column ``toxic``; of several labels of an id the highest
    counts.  From longer texts one passage of ``characters`` is read, at a place given by the hash.
    """
    text, mark = F.col(f"`{text_column}`"), F.xxhash64(F.col(f"`{id_column}`"))
    spare = F.greatest(F.length(text) - characters, F.lit(0)) + 1
    chosen = (labels.where(F.col(f"`{toxic}`").isNotNull() & F.col(f"`{id_column}`").isNotNull())
              .groupBy(F.col(f"`{id_column}`").alias("id")).agg(F.max(f"`{toxic}`").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(documents))
    sample = (docs.select(F.col(f"`{id_column}`").alias("id"), F.substring(
        text, (F.pmod(mark, spare) + 1).cast("int"), F.lit(characters)).alias("text"))
        .join(F.broadcast(chosen), "id").orderBy("id", "text").limit(documents).toPandas())
    chain, numbers = ToxicChain(), {"": 0}
    texts = [np.array([0, *(numbers.setdefault(w, len(numbers)) for w in LETTERS.findall((t or "").lower()))], np.int32)
             for t in sample.text]
    label = sample.label.to_numpy(float)
    if len(texts):
        bad = _labelled_words(texts, label, len(numbers))
        if bad.any():
            chain.fit(list(numbers), texts, bad)
        found = np.array([p.max() > 0.5 for at in range(0, len(texts), 256) for p in chain.tag(list(sample.text[at:at + 256]))])
        share = lambda rows: float((label[rows].sum() + label.mean()) / (rows.sum() + 1))
        chain.if_toxic, chain.if_clean = share(found), share(~found)
    chain.known.clear()
    return chain


def toxicity_of(text: Column, chain: ToxicChain, block: int = 1 << 20) -> Column:
    """Struct of ``score`` and ``spans`` for each whole text.

    ``spans`` lists the probable toxic words as ``start``, ``end`` (characters, end excluded) and
    ``probability``.  The score weighs the shares of toxic documents among those with and without
    such a word by the strongest word's probability, so a null or empty text gets the share of
    those without.
    """
    @F.pandas_udf("score double, spans array<struct<start:int,end:int,probability:double>>")
    def apply(texts: pd.Series) -> pd.DataFrame:
        out, held, size = [], [], 0
        values = [t if isinstance(t, str) else None for t in texts]
        for i, t in enumerate(values):
            held.append(t)
            size += len(t or "")
            if size < block and i + 1 < len(values):
                continue
            for one, p in zip(held, chain.tag(held), strict=True):
                top, spans = float(p.max()) if len(p) > 1 else 0.0, []
                if top > 0.5:
                    hits = set(np.flatnonzero(p[1:] > 0.5).tolist())
                    spans = [{"start": m.start(), "end": m.end(), "probability": float(p[k + 1])}
                             for k, m in enumerate(LETTERS.finditer(one.lower())) if k in hits]
                out.append((top * chain.if_toxic + (1 - top) * chain.if_clean, spans))
            held, size = [], 0
        return pd.DataFrame(out, columns=["score", "spans"])

    return apply(text)
