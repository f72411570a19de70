"""Probability of texts under a subword unigram model that sums over all segmentations.

A word can be cut into vocabulary pieces in many ways.  The model gives each piece a probability and
a text the sum over all ways to cut it.  Pieces never cross a word's start, so this sum factors into
words, and each distinct word of the corpus is worked out only once.  Words seen in training are
pieces of their own, with the share of the text that they make up less a discount; what is taken from
them goes to the vocabulary's pieces.  The probabilities of these start from the vocabulary's own
scores and are fitted to the distinct words of the training texts, each counted once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from talentscope.llm.common import store

START, LN10 = "▁", math.log(10)


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with starting log weights.

    The file's scores are negative ranks by frequency, so a piece weighs 1 / (1 + rank).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    weights = {model.id_to_piece(i): -math.log(1 - min(0.0, model.get_score(i))) for i in ids
               if model.get_score(i) > -1e8 and not model.is_byte(i)}
    rare = min(weights.values())
    return weights | {model.id_to_piece(i): rare for i in ids if model.is_byte(i)}


class Lattice:
    """All ways to cut a word into pieces, weighed in log space."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.prefixes: dict[str, float | None] = {}
        for p, weight in pieces.items():
            if not p.startswith("<0x"):
                for i in range(1, len(p)):
                    self.prefixes.setdefault(p[:i], None)
                self.prefixes[p] = weight

    def by_bytes(self, character: str) -> float:
        return sum(self.pieces.get(f"<0x{b:02X}>", -30.0) for b in character.encode("utf-8", "replace"))

    def edges(self, word: str) -> list[list[tuple[int, float, str]]]:
        """For each place the pieces that start there; bytes stand in for characters without one."""
        get, found = self.prefixes.get, []
        for i in range(len(word)):
            here, alone = [], True
            for j in range(i + 1, len(word) + 1):
                piece = word[i:j]
                weight = get(piece, 0)
                if weight == 0:
                    break
                if weight is not None:
                    here.append((j, weight, piece))
                    if j == i + 1:
                        alone = False
            if alone:
                here.append((i + 1, self.by_bytes(word[i]), word[i]))
            found.append(here)
        return found

    @staticmethod
    def forward(edges: list[list[tuple[int, float, str]]]) -> list[float]:
        """Log probability of reaching each place over all ways."""
        exp, log, reach = math.exp, math.log, [0.0]
        terms: list[list[float]] = [[] for _ in range(len(edges) + 1)]
        for i, here in enumerate(edges):
            at = reach[i]
            for j, weight, _ in here:
                terms[j].append(at + weight)
            arriving = terms[i + 1]
            high = max(arriving)
            reach.append(high if len(arriving) == 1 else high + log(sum([exp(t - high) for t in arriving])))
        return reach

    def log_probability(self, word: str) -> float:
        """Log probability of a word over all ways, found while walking it once."""
        word = START + word
        exp, log, get, size = math.exp, math.log, self.prefixes.get, len(word)
        terms: list[list[float]] = [[] for _ in range(size + 1)]
        at = 0.0
        for i in range(size):
            alone = True
            for j in range(i + 1, size + 1):
                weight = get(word[i:j], 0)
                if weight == 0:
                    break
                if weight is not None:
                    terms[j].append(at + weight)
                    if j == i + 1:
                        alone = False
            if alone:
                terms[i + 1].append(at + self.by_bytes(word[i]))
            arriving = terms[i + 1]
            at = high = max(arriving)
            if len(arriving) > 1:
                at += log(sum([exp(t - high) for t in arriving]))
        return at

    def expected(self, word: str, totals: dict[str, float]) -> None:
        """Add to ``totals`` how often each piece is used in the word, over all ways to cut it."""
        edges = self.edges(START + word)
        reach = self.forward(edges)
        exp, whole, rest = math.exp, reach[-1], [-math.inf] * len(edges) + [0.0]
        for i in range(len(edges) - 1, -1, -1):
            here = edges[i]
            terms = [weight + rest[j] for j, weight, _ in here]
            high = max(terms)
            parts = [exp(t - high) for t in terms]
            rest[i] = high + math.log(sum(parts))
            if (share := reach[i] + high - whole) > -20:
                share = exp(share)
                for (_, _, piece), part in zip(here, parts, strict=True):
                    totals[piece] = totals.get(piece, 0.0) + share * part


def _words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split() if text else []


def _count_words(batches: Iterator[pa.RecordBatch], most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Partial counts of each word in training texts, and of all words seen (0 if in others only)."""
    counts: Counter = Counter()

    def emit() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])
        counts.clear()
        return out

    for batch in batches:
        for text, training in zip(batch.column("text"), batch.column("training").to_pylist(), strict=True):
            words = _words(text.as_py())
            if training:
                counts.update(words)
            else:
                counts.update(dict.fromkeys(words, 0))
            if len(counts) > most:
                yield emit()
    yield emit()


def _hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _fit(words: DataFrame, pieces: dict[str, float], rounds: int) -> dict[str, float]:
    """Fit piece probabilities to the distinct training words by expectation and maximisation."""
    def expect(batches: Iterator[pa.RecordBatch], pieces: dict[str, float]) -> Iterator[pa.RecordBatch]:
        lattice, totals = Lattice(pieces), {}
        for batch in batches:
            for word in batch.column("word").to_pylist():
                lattice.expected(word.decode("utf-8", "replace"), totals)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.float64())], ["piece", "used"])

    for _ in range(rounds):
        rows = (words.where("count > 0").select("word")
                .mapInArrow(lambda b, p=pieces: expect(b, p), "piece string, used double"))
        # Characters outside the vocabulary are as many as the corpus has scripts; bytes share them.
        used: dict[str, float] = dict.fromkeys(pieces, 0.01)
        known = F.broadcast(words.sparkSession.createDataFrame([(p,) for p in pieces], "piece string"))
        for r in rows.groupBy("piece").agg(F.sum("used").alias("used")).join(known, "piece").collect():
            used[r.piece] += r.used
        total = sum(used.values())
        pieces = {p: math.log(n / total) for p, n in used.items()}
    return pieces


def text_likelihood(docs: DataFrame, id_column: str, text_column: str, training: Column, pieces: dict[str, float],
                    rounds: int = 1, frequent: int = 20_000) -> DataFrame:
    """Score each whole text with a model learned from the rows where ``training`` is true.

    Returns, for each row, ``id_column``, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 probability under add-0.1
    smoothed word counts) and ``score`` (log10 probability under the subword model).  A-Z are
    lower-cased; null texts count as empty, which is one end token.  Rows are scored one by one, even
    if they share an id.

    Words that make up more than a ``frequent``-th of all training words, at most that many, are sent
    to every task; the others are joined by a 64-bit hash after being counted within each document.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    words = store(rows.select("text", "training").mapInArrow(_count_words, "word binary, count long")
                  .groupBy("word").agg(F.sum("count").alias("count")), "words")
    of = lambda test: F.count(F.when(test, 1))
    total, distinct, once, twice = words.agg(F.coalesce(F.sum("count"), F.lit(0)), of(F.col("count") > 0),
                                             of(F.col("count") == 1), of(F.col("count") == 2)).first()
    documents = rows.where("training").count()
    tokens, kinds = total + documents, distinct + (documents > 0)
    pieces = _fit(words, pieces, rounds) if total else pieces
    scale = math.log(sum(map(math.exp, pieces.values())))
    pieces = {p: w - scale for p, w in pieces.items()}
    discount = (once + 0.1) / (once + 2 * twice + 0.2)
    spare, end_share = ((x + 0.1) / (tokens + 0.2) for x in (discount * distinct, documents))
    base = lambda count: math.log10((count + 0.1) / (tokens + 0.1 * (kinds + 1)))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)

        def value(word: bytes, count: int) -> float:
            new = math.log(spare) + lattice.log_probability(word.decode("utf-8", "replace"))
            seen = math.log((count - discount) / (tokens + 0.2)) if count else -math.inf
            return (max(new, seen) + math.log1p(math.exp(-abs(new - seen)))) / LN10

        for batch in batches:
            names, counts = batch.column("word").to_pylist(), batch.column("count").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(names)), batch.column("word"),
                 batch.column("count"), pa.array(map(value, names, counts), pa.float64())],
                ["hash", "word", "count", "value"])

    scored = store(words.mapInArrow(score_words, "hash long, word binary, count long, value double"), "scored-words")
    common = scored.where(F.col("count") * frequent > total).select("word", "count", "value").collect()
    shared = spark.sparkContext.broadcast({bytes(r.word): (r["count"] > 0, base(r["count"]), r.value) for r in common})
    end = (int(documents > 0), base(documents), math.log10(end_share))

    def sum_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the sums over frequent words for each text, and one for each other word."""
        known, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            heads, sizes, hashes, times = [], [], [], []
            for id_, text, learned in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("training").to_pylist(), strict=True):
                counts = Counter(_words(text.as_py()))
                n, (seen, plain, value) = 1 + counts.total(), end
                for word in counts.keys() & known.keys():
                    k, hit = counts[word], known[word]
                    seen, plain, value = seen + k * hit[0], plain + k * hit[1], value + k * hit[2]
                others = counts.keys() - known.keys()
                hashes.append(_hashes(others))
                times.append(np.fromiter(map(counts.__getitem__, others), np.int32, len(others)))
                sizes.append(len(others))
                heads.append((id_, learned, n, seen, plain, value))
            rows_ = row + np.arange(len(heads))
            row += len(heads)
            columns = [rows_, rows_, np.zeros(len(heads), np.int32), *zip(*heads, strict=True)] if heads else [[]] * 9
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
            if hashes:
                counted = [np.repeat(rows_, sizes), np.concatenate(hashes), np.concatenate(times)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, counted), *[pa.nulls(len(counted[0]), t) for t in types[3:]]], names)

    fields = {"row": "long", "hash": "long", "times": "int", "id": rows.schema["id"].dataType.simpleString(), "training": "boolean",
              "n": "long", "seen": "long", "plain": "double", "value": "double"}
    names = list(fields)
    id_type = to_arrow_type(rows.schema["id"].dataType)
    types = [pa.int64(), pa.int64(), pa.int32(), id_type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    parts = rows.mapInArrow(sum_texts, ", ".join(f"{k} {v}" for k, v in fields.items()))
    rare = scored.where(F.col("count") * frequent <= total).select("hash", "count", F.col("value").alias("each"))
    hit = parts.join(rare, "hash", "left")
    times, count = F.col("times"), F.col("count")
    plain = F.log10((count + 0.1) / F.lit(tokens + 0.1 * (kinds + 1)))
    sums = hit.groupBy("row").agg(
        F.max("id").alias(id_column), F.max("training").alias("training"), F.max("n").alias("n_tokens"),
        F.sum(F.coalesce("seen", F.when(count > 0, times).otherwise(0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum(F.coalesce("plain", times * plain)).alias("base_score"),
        F.sum(F.coalesce("value", times * F.col("each"))).alias("score"))
    return sums.drop("row")
