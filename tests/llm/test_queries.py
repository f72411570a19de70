"""The corpus queries against brute-force versions over small tables. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentscope.llm import merkle, queries, secrets, whitening

CAPITALS = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def sha(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def crc(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Documents with null, empty, repeated and long texts, and made-up credentials in some."""
    r = random.Random(7)
    word = lambda: "".join(r.choices("abcdefghij", k=r.randint(2, 7)))
    keys = ['password = "Hunter2Hunter2"', "API_KEY: abcdefghijkl.mnop", "token=short", "AKIA" + "Q7" * 8, "AKIASHORT",
            "0123456789abcdef0123", "token=secret: abcdefghijklmnop", "x" * 40, "Zm9vYmFyL2JhejpxdXV4OjQ4MTUxNjIzNDI",
            "ſecret=abcdefghijklmnop", "Ünï token:  'deadbeefdeadbeef'"]  # invented for this test
    rows = []
    for i in range(700):
        text = " ".join(word() for _ in range(r.randint(1, 30))).capitalize()
        if i % 5 == 0:
            text += " " + r.choice(keys) + " " + r.choice(keys)
        rows.append((i, text, r.choice(["en", "en", "en", "de", "fr", None, "é"]), r.choice(["a", "b", None]), len(text)))
    rows += [(800, None, None, None, None), (801, "", "it", "a", 0), (802, rows[0][1], "en", "a", 3),
             (803, "A b " * 50_000 + keys[0], "en", "b", 200_000), (804, "\U0001F600 " + keys[0], "en", "b", 9)]
    return rows


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    r = np.random.default_rng(3)
    vectors = (r.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32).tolist()
    vectors += vectors[:40] + [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    spark.createDataFrame([(i, v, i % 3) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int").write.parquet(
        f"{path}/embeddings.parquet")
    return path


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def proof(levels: list[list[str]], at: int) -> list[tuple[int, list[str]]]:
    steps = []
    for nodes in levels[:-1]:
        first = at // 8 * 8
        steps.append((at - first, [n for i, n in enumerate(nodes[first:first + 8], first) if i != at]))
        at //= 8
    return steps


def test_proofs_equal_a_whole_tree(spark, corpus, folder):
    leaf = lambda row: sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    rows = {d: (d, source, lang, n, text) for d, text, lang, source, n in corpus}
    langs = sorted({r[2] for r in rows.values()}, key=lambda x: (x is not None, (x or "").encode()))
    ids = {x: sorted(d for d, r in rows.items() if r[2] == x) for x in langs}
    trees = {x: tree([leaf(rows[d]) for d in ids[x]]) for x in langs}
    top = tree([trees[x][-1][0] for x in langs])
    got = {r.doc_id: r for r in queries.proven_documents(spark, folder).collect()}
    assert got.keys() == rows.keys()
    for k, lang in enumerate(langs):
        for i, d in enumerate(ids[lang]):
            steps, r = proof(trees[lang], i) + proof(top, k), got[d]
            text = rows[d][4]
            node = leaf((*rows[d][:4], text.translate(CAPITALS) if text and crc(d) % 3 == 0 else text))
            for at, others in steps:
                node = sha([*others[:at], node, *others[at:]])
            assert (r.leaf, r.subroot, r.root) == (trees[lang][0][i], trees[lang][-1][0], top[-1][0])
            assert r.proof_sha256 == sha(o for _, others in steps for o in others)
            assert (r.folded_root, r.verified) == (node, node == r.root)


def test_proofs_of_odd_tables(spark):
    rows = spark.createDataFrame([(None, "x"), (1, "x"), (1, "x"), (1, None)], "row long, digest string")
    prove = lambda t: merkle.merkle_proofs(t, merkle.row_digest(F.col("row"), F.col("digest")), F.lit(None).cast("int"), F.col("row"), ["row", "digest"])
    got = prove(rows).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 4 and all(r.folded == r.root == r.subroot for r in got)
    alone = prove(rows.limit(1)).first()
    assert alone.leaf == alone.root and alone.path == []
    assert prove(rows.limit(0)).collect() == []


def test_known_secrets_equal_the_plain_patterns(spark, corpus, folder):
    forms = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    got = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    assert len(got) == len(corpus)
    for d, text, *_ in corpus:
        found = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(forms) for m in p.finditer(text or "") if len(m.group(g)) >= least]
        base = [f"{forms[k][0]}:{start}:{end}" for start, k, end in sorted(found)]
        assert got[d].base_sha256 == sha([",".join(base)])
        assert [got[d].n_assign, got[d].n_access, got[d].n_hex] == [sum(k == i for _, k, _ in found) for i in range(3)]
        assert set(base) <= set(got[d].spans.split(",")) | {""}


def test_windows_of_high_entropy_are_found(spark):
    r = random.Random(5)
    for alphabet, least in (("0123456789ABCDEF", 3.2), ("abcXYZ019+/", 3.0), ("ab", 1.0)):
        run = "".join(r.choices(alphabet, k=90)) + "a" * 40 + "".join(r.choices(alphabet, k=30))
        covered = set()
        for i in range(len(run) - secrets.WINDOW + 1):
            part = run[i:i + secrets.WINDOW]
            if -sum(p * math.log2(p) for c in set(part) if (p := part.count(c) / len(part))) >= least:
                covered |= set(range(i, i + secrets.WINDOW))
        assert {i for a, b in secrets.random_spans(run, least) for i in range(a, b)} == covered
    # Strings made up for this test: a random key, an alphabet, a path and a long word.
    texts = ["key Zq8vT1xLw0RkYp5NcJ3hUe7MbGs9 end", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "usr/share/Doc9/x7Qz/LkP2/mN5vB8/Tt", "m" * 30 + "nop" * 5]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "i int, t string")
    found = {r.i: [tuple(s) for s in r.s] for r in table.select("i", secrets.secrets_of(F.col("t")).alias("s")).collect()}
    assert found == {0: [("random_text", 4, 32)], **{i: [] for i in range(1, 6)}}
    assert table.where("i = 1").select(secrets.secrets_of(F.col("t"), allowed=()).alias("s")).first().s


def test_whitening_equals_a_decomposition_in_memory(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    x = {i: [math.floor(256 * c) for c in v] for i, v in rows.items() if v and all(c is not None and math.isfinite(c) for c in v)}
    fitted = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(fitted), fitted.sum(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    got = queries.whitened_vectors(spark, folder).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in sorted(x) for c in range(1, 5)]
    for r in got:
        e, axis = values[-r.component], axes[:, -r.component]
        assert abs(r.whitened) == pytest.approx(abs((x[r.vec_id] - sums / n) @ axis) / e**0.5, abs=1e-9)
        assert (r.n, r.deviation) == (n, sum(int(d)**2 for d in n * np.array(x[r.vec_id]) - sums))
        assert r.explained == pytest.approx(e / values.sum()) and r.identity_error < 1e-9


def test_whitening_of_dependent_and_odd_vectors(spark):
    r = np.random.default_rng(0)
    flat = [[float(a), float(b), float(a + b), 1.0] for a, b in r.integers(-9, 9, (200, 2))]
    table = lambda rows: spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "row long, x array<double>")
    got = whitening.whiten(table(flat), "x", ["row"]).collect()
    assert {g.component for g in got} == {1, 2} and got[0].identity_error < 1e-9  # only two are independent
    assert whitening.whiten(table([]), "x", ["row"]).collect() == []
    assert whitening.whiten(table([[1.0, 2.0]] * 3 + [None]), "x", ["row"]).collect() == []
    got = whitening.whiten(table([[1e15, 0.0], [0.0], [], [5.0, 7.0]]), "x", ["row"]).collect()
    assert {g.row for g in got} == {0, 1, 2, 3} and got[0].deviation is None  # too large for a long
