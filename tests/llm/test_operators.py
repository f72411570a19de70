"""Corpus operators against brute-force versions, and on odd rows. All texts are made up."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from talentscope.llm import (decontamination, embeddings, language, likelihood, lines, mixing, sharding,
                             simhash, toxicity, urls)
from talentscope.llm.queries import word_count

#: Extra columns that share names with the operators' own working columns.
CLASHES = ["row", "id", "tie", "weight", "part", "position", "before", "rank", "at", "fingerprint", "first", "set",
           "order", "found", "label", "vector", "host", "shard", "used_for", "score"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)


def words(seed: int, n: int, vocabulary: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(vocabulary, k=r.randint(2, 6))) for _ in range(n))


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, *["x"] * len(CLASHES)) for r in rows], SCHEMA)


ODD = [(1, words(1, 40), "en", "a", 100), (1, words(1, 40), "en", "a", 100), (2, None, None, None, None),
       (3, "", "en", "b", 0), (None, words(2, 30), "de", "a", 50), (4, "  \n\t ", "en", None, 5),
       (5, words(3, 30_000), "de", "b", 9), (6, "\U0001F600 é\u0000 x", "de", "b", 9), (7, words(1, 40).upper(), "en", "c", 100)]


def operators(spark):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    labels = spark.createDataFrame([(1, 1), (1, 0), (5, 0), (None, 1), (9, None)], "doc_id long, toxic int")
    bench = spark.createDataFrame([(1, words(1, 40)), (2, None), (3, "too short")], "item_id long, text string")

    def classified(docs):
        net, names = language.train(docs, "text", "lang", "doc_id", epochs=1)
        return docs.withColumn("found", language.language_of(F.col("text"), net, names))

    return {
        "shards": lambda d: sharding.hilbert_shards(d, ["source", "lang", "n_chars"], "doc_id", size, 3),
        "mix": lambda d: mixing.mix_sources(d, F.array("source"), word_count(), "doc_id", mixing.source_targets),
        "simhash": lambda d: simhash.near_duplicates(d, "doc_id", "text"),
        "language": classified,
        "toxicity": lambda d: d.withColumn("found", toxicity.toxicity_of(
            F.col("text"), toxicity.train(d, labels, "text", "doc_id", "toxic"))),
        "lines": lambda d: lines.drop_repeated_lines(d, least_words=20),
        "likelihood": lambda d: likelihood.text_likelihood(d, "doc_id", "text", F.col("doc_id") != 7, {"▁": -1.0, "a": -2.0}),
        "vectors": lambda d: embeddings.near_vectors(
            d.withColumn("v", F.when(F.col("doc_id") > 2, F.array(F.lit(1.0), "n_chars"))), "doc_id", "v", "lang"),
        "urls": lambda d: urls.judge_urls(d, [], d.select(F.col("text").alias("source"), F.col("lang").alias("target")), "text"),
        "benchmark": lambda d: decontamination.benchmark_overlaps(d, bench),
    }


@pytest.mark.parametrize("name", ["shards", "mix", "simhash", "language", "toxicity", "lines", "likelihood", "vectors", "urls", "benchmark"])
def test_odd_rows_and_empty_tables(spark, name):
    apply = operators(spark)[name]
    got = apply(documents(spark, ODD)).collect()
    if name == "benchmark":
        assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (7, 1)]
    else:
        assert Counter(r.doc_id for r in got) == Counter(r[0] for r in ODD)
    assert apply(documents(spark, [])).collect() == []


def test_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(sharding.hilbert_index(cells, 3))
    assert sorted(sharding.hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_shards_are_even_runs_with_narrow_ranges(spark):
    r = random.Random(1)
    rows = [(i, "x" * r.randint(1, 50), r.choice("abcd"), r.choice("pqrstuvw"), r.randint(0, 999)) for i in range(4000)]
    got = sharding.hilbert_shards(documents(spark, rows), ["source", "lang", "n_chars"], "doc_id", F.length("text"), 8).toPandas()
    sums = got.text.str.len().groupby(got["shard"]).sum()
    assert sums.max() - sums.min() <= 100
    for _, g in got.groupby("shard"):
        assert sorted(g.slot) == list(range(len(g)))
    spans = got.groupby("shard").agg(a=("source", "nunique"), b=("lang", "nunique"))
    assert (spans.a / 8 * spans.b / 4).mean() < 0.6


def test_flow_prefers_first_uses_and_meets_quotas():
    capacity = {("a",): 10.0, ("a", "b"): 10.0, ("b",): 5.0}
    flow = mixing.min_cost_flow(capacity, {"a": 18.0, "b": 7.0}, 2)
    used = {p: sum(v for (q, _), v in flow.items() if q == p) for p in capacity}
    assert used == capacity  # nothing is repeated while unused words are left
    flow = mixing.min_cost_flow(capacity, {"a": 30.0, "b": 12.0}, 2)
    assert sum(v for (_, s), v in flow.items() if s == "a") == pytest.approx(30)
    assert sum(v for (_, s), v in flow.items() if s == "b") == pytest.approx(12)


def test_overlapping_sources_meet_their_quotas(spark):
    r = random.Random(2)
    rows = [(i, words(i, r.randint(1, 9)), r.choice(["a", "b", "a,b"]), "s", 0) for i in range(2000)]
    docs = documents(spark, rows)
    want = {}
    got = mixing.mix_sources(docs, F.split("lang", ","), word_count(), "doc_id",
                             lambda have: want.update({s: 0.9 * n for s, n in have.items()}) or want).collect()
    taken = Counter()
    for row in got:
        assert len(row.used_for) <= 2 and set(row.used_for) <= set(row.lang.split(","))
        for s in row.used_for:
            taken[s] += len(row.text.split())
    assert all(abs(taken[s] - want[s]) <= 30 for s in want)


def test_tree_finds_all_groups_within_radius():
    r = random.Random(3)
    values = {r.getrandbits(64) - (1 << 63) for _ in range(60)}
    for v in list(values):
        values |= {v ^ (1 << r.randrange(62)) ^ (1 << r.randrange(62)) for _ in range(3)}
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for u, v in simhash.tree_links(sorted(values), 2):
        assert (u ^ v).bit_count() <= 2
        root[find(u)] = find(v)
    for u, v in itertools.combinations(values, 2):
        if (u ^ v).bit_count() <= 2:
            assert find(u) == find(v)


def test_crowded_shards_are_cut_without_loss(spark):
    base = 0x0123456789ABCDEF
    values = [base ^ (a << 3) ^ (b << 40) for a in range(20) for b in range(20)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(prints, 2, most=30).collect()
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for u, v in links:
        root[find(u)] = find(v)
    assert all(find(u) == find(v) for u, v in itertools.combinations(values, 2) if (u ^ v).bit_count() <= 2)


def test_fingerprint_matches_bit_counts():
    for text, n in ((words(5, 700), 3), ("One two", 3), ("a b c", 3)):
        w = text.lower().split()
        shingles = [" ".join(w[i:i + n]) for i in range(max(1, len(w) - n + 1))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text, n) % (1 << 64) == want


def test_languages_told_apart_on_unseen_texts(spark):
    rows = [(i, words(i, 5 + i % 60, "abcde" if i % 2 else "defgh"), "ab" if i % 2 else "fg", "s", 0) for i in range(600)]
    docs = documents(spark, rows)
    net, names = language.train(docs.where("doc_id < 400"), "text", "lang", "doc_id", epochs=4)
    got = docs.where("doc_id >= 400").withColumn("found", language.language_of(F.col("text"), net, names)["language"])
    assert got.where("found = lang").count() >= 190


def test_toxic_words_found_with_offsets(spark):
    # "grobnik" and "zlodur" are invented insults.
    r = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        text = words(i, 50).split()
        if i % 4 == 0:
            text[r.randrange(50)] = r.choice(["Grobnik!", "zlodur"])
        rows.append((i, " ".join(text), "en", "s", 0))
        labels.append((i, int(i % 4 == 0)))
    docs, labels = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    chain = toxicity.train(docs, labels.where("doc_id < 400"), "text", "doc_id", "toxic")
    for r in docs.where("doc_id >= 400").withColumn("found", toxicity.toxicity_of(F.col("text"), chain)).collect():
        assert (r.found.score >= 0.7) == (r.doc_id % 4 == 0)
        assert {r.text[s.start:s.end].lower() for s in r.found.spans} <= {"grobnik", "zlodur"}


def test_chain_marginals_match_enumeration():
    chain = toxicity.ToxicChain()
    chain.moves = np.array([0.3, -0.7, 0.2, 0.9])
    odds = np.array([0.5, -1.0, 2.0, -0.3])
    totals, toxic = 0.0, np.zeros(4)
    for tags in itertools.product((0, 1), repeat=4):
        path = (0, *tags, 0)  # a text starts and ends clean
        weight = math.exp(sum(o for o, t in zip(odds, tags, strict=True) if t)
                          + sum(chain.moves[2 * a + b] for a, b in itertools.pairwise(path)))
        totals, toxic = totals + weight, toxic + weight * np.array(tags)
    assert np.allclose(chain.marginals(odds)[0], toxic / totals, atol=1e-9)


def test_lattice_sums_all_segmentations():
    pieces = {"▁": -1.0, "▁a": -1.5, "a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -4.0}
    ways = [["▁", "a", "b"], ["▁a", "b"], ["▁", "ab"], ["▁ab"]]
    want = math.log(sum(math.exp(sum(pieces[p] for p in w)) for w in ways))
    lattice = likelihood.Lattice(pieces)
    assert lattice.log_probability("ab") == pytest.approx(want)
    used: dict = {}
    lattice.expected("ab", used)
    assert sum(len(p) * n for p, n in used.items()) == pytest.approx(3)  # pieces cover the word once


def test_likelihood_base_scores(spark):
    pieces = likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(i, words(i % 70, 20 + i % 7), "en", "s", 0) for i in range(100)]
    training = zlib.crc32(b"1") >= 0 and F.col("doc_id") < 80
    got = likelihood.text_likelihood(documents(spark, rows), "doc_id", "text", training, pieces, frequent=50).collect()
    counts = Counter(w for i, t, *_ in rows if i < 80 for w in [*t.split(), None])
    n, v = counts.total(), len(counts)
    for r in got:
        tokens = [*rows[r.doc_id][1].split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))
        assert -1000 < r.score < 0


def test_pieces_are_learned_from_repeated_words_too(spark):
    pieces = {"▁": -1.0, "a": -2.0, "b": -2.0, "c": -2.0}
    once, twice = ([(w.encode(), n) for w in ("aaab", "aab", "aaa")] for n in (1, 2))
    fitted = [likelihood._fit(spark.createDataFrame(rows, "word binary, count long"), pieces, 1) for rows in (once, twice)]
    assert fitted[0] == pytest.approx(fitted[1])
    assert fitted[1]["a"] > fitted[1]["b"] > fitted[1]["c"]


def test_later_copies_of_runs_are_deleted(spark):
    shared = [words(100 + i, 15) for i in range(4)]
    texts = {1: ["start one", *shared, "end"], 2: [words(7, 8), *shared[1:], "", "last words"], 3: [shared[0], "alone"],
             4: ["start one", shared[2], shared[3]]}
    docs = documents(spark, [(i, "\n".join(t), "en", "s", 0) for i, t in texts.items()])
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs, least_words=40).collect()}
    assert {i: r.removed_lines for i, r in got.items()} == {1: [], 2: [1, 2, 3], 3: [], 4: []}
    assert got[2].text == "\n".join([texts[2][0], "", "last words"])


def test_repeated_runs_match_a_brute_force_search(spark):
    r = random.Random(5)
    passages = [[" ".join(r.choices("abcd", k=r.choice([1, 1, 2, 6]))) for _ in range(60)] for _ in range(3)]
    texts = {}
    for i in range(80):
        lines_ = []
        for _ in range(r.randint(0, 5)):
            start = r.randint(0, 40)
            lines_ += r.choice(passages)[start:start + r.randint(1, 30)] + r.choice([[], ["", words(i, 3)]])
        texts[i] = "\n".join(lines_)
    seen, want = set(), {}
    for i, text in texts.items():
        parts = text.split("\n")
        full, gone = [n for n, x in enumerate(parts) if x.split()], set()
        for a in range(len(full)):
            total = list(itertools.accumulate(len(parts[n].split()) for n in full[a:]))
            if total[-1] >= 20:
                run = full[a:a + 1 + next(n for n, t in enumerate(total) if t >= 20)]
                key = tuple(parts[n] for n in run)
                gone |= set(run) if key in seen else set()
                seen.add(key)
        want[i] = sorted(gone)
    docs = documents(spark, [(i, t, "en", "s", 0) for i, t in texts.items()]).repartition(5)
    got = {x.doc_id: x.removed_lines for x in lines.drop_repeated_lines(docs, least_words=20).collect()}
    assert got == want and any(want.values())


def test_replaced_words_do_not_hide_a_passage(spark):
    item = words(50, 40).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    partly = item[:9] + words(51, 40).split()
    rows = [(i, f"{words(60 + i, 30)} {' '.join(t)} {words(80 + i, 30)}", "en", "s", 0) for i, t in enumerate((item, changed, partly))]
    bench = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    for rows_broadcast in (0, 1000):
        got = decontamination.benchmark_overlaps(documents(spark, rows), bench, broadcast_rows=rows_broadcast).collect()
        assert sorted((r.doc_id, r.item_id, r.first_word) for r in got) == [(0, 5, 30), (1, 5, 30)]


def test_masks_fit_between_all_allowed_replacements():
    for size in range(1, 26):
        fits = [sum(1 << at + k for k, c in enumerate(mask) if c == "1") for mask, (least, most) in decontamination.MASKS.items()
                if least <= size <= most for at in range(size - len(mask) + 1)]
        for replaced in itertools.combinations(range(size), size // 5):
            gone = sum(1 << i for i in replaced)
            assert any(not gone & f for f in fits), (size, replaced)


def test_short_passages_are_found_at_every_start(spark):
    sizes, replaced = (1, 2, 3, 4, 5, 6, 7, 10, 15), {5: [1], 6: [2], 10: [3, 7], 15: [3, 7, 11]}
    items = {n: [f"{w}{n}" for w in words(200 + n, n).split()] for n in sizes}
    changed = {n: ["other" if i in replaced.get(n, []) else w for i, w in enumerate(t)] for n, t in items.items()}
    rows = [(2 * n + odd, f"{words(n, 8 + odd)} {' '.join(t)} {words(300 + n, 9)}", "en", "s", 0) for n, t in changed.items() for odd in (0, 1)]
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    got = decontamination.benchmark_overlaps(documents(spark, rows), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in got) == [(2 * n + odd, n, 8 + odd) for n in sizes for odd in (0, 1)]


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(0)
    centres = r.standard_normal((30, 16))
    x = np.concatenate([centres + 0.03 * k * r.standard_normal((30, 16)) for k in range(8)] + [centres[:5]])
    labels = r.integers(0, 2, len(x))
    table = spark.createDataFrame([(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(x, labels, strict=True))],
                                  "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    for _ in x:
        group = np.minimum(group, np.where(near, group, len(x)).min(1))
    got = embeddings.near_vectors(table, window=4, block=3).orderBy("vec_id").collect()
    assert [(g.n_links, g.component_id, g.kept) for g in got] == [(n, c, i == c) for i, (n, c) in enumerate(zip(near.sum(1), group, strict=True))]


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    rules = [urls.Rule("block", "bad.org", "/"), urls.Rule("allow", "good.org", "/")]
    html = '<html><head><link rel="canonical" href="{}"></head></html>'
    pages = spark.createDataFrame([
        (1, "http://Bad.org/x?q=1#f", None), (2, "http://mirror.net/x", html.format("http://bad.org/x?q=1")),
        (3, "https://far.net/y/", '<meta http-equiv="refresh" content="0; url=http://mirror.net/x?utm_source=a">'),
        (4, "http://good.org/x", html.format("http://bad.org/x?q=1")), (5, "http://other.net/", None), (6, "no url", None),
        (7, None, None), (8, "http://sub.good.org", None)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules, urls.declared_links(pages)).collect()}
    assert got == {1: ("bad.org", "/x", "bad.org/", "block"), 2: ("mirror.net", "/x", None, "block"), 3: ("far.net", "/y/", None, "block"),
                   4: ("good.org", "/x", "good.org/", "allow"), 5: ("other.net", "/", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("", "", None, "allow"), 8: ("sub.good.org", "", None, "allow")}


def similar_vectors(n: int, pairs: int, seed: int = 1) -> np.ndarray:
    """Unit vectors around one direction, at a mean cosine of 0.9; the last ``pairs`` have a partner at 0.981."""
    r = np.random.default_rng(seed)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    x = unit(np.sqrt(0.9) * np.eye(64)[:1] + np.sqrt(0.1 / 63) * r.standard_normal((n, 64)))
    apart = r.standard_normal((pairs, 64))
    apart = unit(apart - (apart * x[:pairs]).sum(1)[:, None] * x[:pairs])
    return np.concatenate([x, 0.981 * x[:pairs] + np.sqrt(1 - 0.981**2) * apart])


def test_links_are_found_among_similar_vectors(spark):
    x = similar_vectors(12_000, 500)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    kept = {r.vec_id: r.component_id for r in embeddings.near_vectors(table).collect()}
    assert sum(kept[12_000 + i] == kept[i] for i in range(500)) >= 495


def test_rules_fit_links_as_they_are_spelled(spark):
    rules, link = [urls.Rule("block", "net", "/es/")], '<link rel="canonical" href="{}">'

    def verdicts(*rows):
        pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
        return [r.verdict for r in urls.judge_urls(pages, rules, urls.declared_links(pages)).orderBy("page_id").collect()]

    assert verdicts(("http://x.net/es", None), ("http://y.org/", link.format("http://x.net/es"))) == ["allow", "allow"]
    assert verdicts(("http://x.net/es", None), ("http://y.org/", link.format("http://x.net/es/"))) == ["block", "block"]
