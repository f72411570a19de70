"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over byte embeddings; each keeps its strongest response in a
window, and a softmax layer turns these into language probabilities.  The network is trained in
numpy on a bounded sample of labelled passages and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"


def windows(text: str, width: int) -> np.ndarray:
    """The UTF-8 bytes of a text, A-Z lower-cased, in rows of ``width``; zeros fill the last."""
    data = text.encode("utf-8", "replace").lower()
    rows = max(1, -(-len(data) // width))
    return np.frombuffer(data.ljust(rows * width, b"\0"), np.uint8).reshape(rows, width)


class ByteNet:
    """Byte embeddings, filters of several widths, max pooling and a softmax layer."""

    def __init__(self, classes: int, widths: tuple = (2, 3, 4), depth: int = 8, filters: int = 16,
                 seed: int = 0):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.widths = widths
        self.weights = {"bytes": draw(256, depth) * 8, "out": draw(filters * len(widths), classes),
                        "bias": np.zeros(classes, np.float32)}
        for w in widths:
            self.weights[f"filter{w}"] = draw(w * depth, filters)
            self.weights[f"level{w}"] = np.zeros(filters, np.float32)

    def _pooled(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list]:
        p, (n, length) = self.weights, rows.shape
        seen = p["bytes"][rows]
        best, at = [], []
        for w in self.widths:
            spans = np.lib.stride_tricks.sliding_window_view(seen.reshape(n, -1), w * seen.shape[2], axis=1)
            spans = np.ascontiguousarray(spans[:, ::seen.shape[2]])
            found = (spans.reshape(-1, spans.shape[2]) @ p[f"filter{w}"]).reshape(n, length - w + 1, -1)
            at.append(found.argmax(1) if places else None)
            best.append(found.max(1) + p[f"level{w}"])
        return np.maximum(np.concatenate(best, 1), 0), at

    def probabilities(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray, list]:
        pooled, at = self._pooled(rows, places)
        z = pooled @ self.weights["out"] + self.weights["bias"]
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True), pooled, at

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict:
        p, n = self.weights, np.arange(len(rows))
        error, pooled, at = self.probabilities(rows, places=True)
        error[n, labels] -= 1
        error /= len(rows)
        g = {"out": pooled.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(p["bytes"])}
        back = (error @ p["out"].T) * (pooled > 0)
        depth, filters = p["bytes"].shape[1], p["out"].shape[0] // len(self.widths)
        for i, w in enumerate(self.widths):
            d = back[:, i * filters:(i + 1) * filters]
            spans = rows[n[:, None, None], at[i][:, :, None] + np.arange(w)]  # row, filter, byte
            seen = p["bytes"][spans].reshape(len(rows), filters, w * depth)
            g[f"filter{w}"] = np.einsum("nf,nfk->kf", d, seen)
            g[f"level{w}"] = d.sum(0)
            to_bytes = d[:, :, None] * p[f"filter{w}"].T[None]
            np.add.at(g["bytes"], spans, to_bytes.reshape(*spans.shape, depth))
        return g

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.004,
            seed: int = 0) -> None:
        """Minimise the cross-entropy with Adam over shuffled batches."""
        r, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = r.permutation(len(rows))
            for i in range(0, len(rows), batch):
                step += 1
                for k, g in self._gradients(rows[order[i:i + batch]], labels[order[i:i + batch]]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    scale = rate / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= (scale * mean[k]).astype(np.float32)


def train(docs: DataFrame, text_column: str, label_column: str, id_column: str, passages: int = 6000,
          characters: int = 1000, width: int = 256, epochs: int = 6) -> tuple[ByteNet | None, list[str]]:
    """Fit a network to at most ``passages`` rows with a text and a label, chosen by a hash of the row.

    One passage of at most ``characters`` is read from each, at a place given by the hash.  Its
    windows are cut to varied lengths, so that short texts are learned too.
    """
    text = F.col(f"`{text_column}`")
    mark = F.xxhash64(F.col(f"`{id_column}`"), text)
    spare = F.greatest(F.length(text) - characters, F.lit(0)) + 1
    labelled = docs.where(F.col(f"`{label_column}`").isNotNull() & text.rlike(r"\p{L}"))
    # Only rows below this hash are fetched: a few more than needed, however many there are.
    share = min(1.0, 1.1 * passages / max(1, labelled.count()))
    sample = (labelled.where(mark.cast("double") <= (2 * share - 1) * 2.0**63)
              .select(mark.alias("mark"), F.col(f"`{label_column}`").alias("label"),
                      F.substring(text, (F.pmod(mark, spare) + 1).cast("int"), F.lit(characters)).alias("text"))
              .orderBy("mark", "label", "text").limit(passages).toPandas())
    names = sorted(sample.label.unique())
    if not names:
        return None, []
    rows = [windows(t, width) for t in sample.text]
    labels = np.repeat([names.index(x) for x in sample.label], [len(r) for r in rows])
    cut = np.concatenate(rows).copy()
    keep = np.random.default_rng(1).integers(16, 2 * width, len(cut))
    cut[np.arange(width)[None] >= keep[:, None]] = 0
    net = ByteNet(len(names))
    net.fit(cut, labels, epochs)
    return net, names


def _classify(texts: pd.Series, net: ByteNet | None, names: list[str], width: int,
              block: int = 256) -> Iterator[tuple[str, float]]:
    """Language and probability of each text: the mean over its windows, weighted by their bytes."""
    sums = np.zeros((len(texts), max(1, len(names))))
    held: list[tuple[int, np.ndarray]] = []

    def flush() -> None:
        rows, owner = np.concatenate([r for _, r in held]), np.repeat([i for i, _ in held], [len(r) for _, r in held])
        for at in range(0, len(rows), block):
            part = rows[at:at + block]
            np.add.at(sums, owner[at:at + block], net.probabilities(part)[0] * (part != 0).sum(1)[:, None])
        held.clear()

    waiting = 0
    for i, t in enumerate(texts):
        if names and isinstance(t, str) and any(map(str.isalpha, t)):
            held.append((i, windows(t, width)))
            waiting += len(held[-1][1])
            if waiting >= 8 * block:
                flush()
                waiting = 0
    if held:
        flush()
    for row in sums:
        yield (names[row.argmax()], float(row.max() / row.sum())) if row.any() else (UNKNOWN, 0.0)


def language_of(text: Column, net: ByteNet | None, names: list[str], width: int = 256) -> Column:
    """Struct of ``language`` and ``score`` (its probability) for each whole text.

    Texts that are null or hold no letter, and all texts if there was nothing to learn from, get
    ``und`` and 0.
    """
    @F.pandas_udf("language string, score double")
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(_classify(texts, net, names, width)), columns=["language", "score"])

    return apply(text)
