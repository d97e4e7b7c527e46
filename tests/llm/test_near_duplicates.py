"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import inspect
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import near_duplicates
from tidewater.llm.near_duplicates import SetPairs, drop_near_duplicates, near_duplicate_groups
from tidewater.llm.words import shingle_sets

SCHEMA = "doc_id bigint, text string, component_id string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t, *_ in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: edited copies, exact copies, a passage many texts share, odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(800)]
    passage = rng.choices(vocabulary, k=60)
    out = []
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.randint(30, 160))
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 7)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    out += [" ".join(rng.choices(vocabulary, k=30) + passage + rng.choices(vocabulary, k=30)) for _ in range(30)]
    out += [None, "", " \t\n", "One two", "one  TWO\n", "one two three four five", "É é", "é é", "x" * 70_000, "a b c"]
    out += [" ".join(vocabulary * 25), " ".join(vocabulary * 25 + ["end"])]
    rng.shuffle(out)
    return [(3 * i + 1, t, "other") for i, t in enumerate(out)]


@pytest.mark.parametrize("node_size,block", [(256, 1_000_000), (4, 300)])
def test_groups_equal_brute_force(spark, rows, node_size, block):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = near_duplicate_groups(docs, node_size=node_size, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_repeated_and_missing_ids(spark):
    same = "one two three four five six"
    rows = [(1, same, "a"), (1, same, "a"), (2, same, None), (None, same, "b"), (None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert got == [(1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True), (None, 2, None, True)]
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [rows[0], rows[3], rows[4]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(docs).collect() == [] and drop_near_duplicates(docs).columns == docs.columns


def similar_sets(sets, percent):
    shared = [SetPairs(sets).shared(k) for k in range(len(sets))]
    return np.array([100 * both >= percent * union for both, union in shared])


def test_boundary_of_similarity():
    a, b, c = np.arange(0, 7), np.arange(1, 8), np.arange(0, 8)
    got = similar_sets([x.astype(np.uint64) for x in (a, b, c)], 75)
    assert got.tolist() == [[True, True, True], [True, True, True], [True, True, True]]
    assert not similar_sets([a.astype(np.uint64), (a + 2).astype(np.uint64)], 75)[0, 1]


def test_forest_connects_what_is_similar():
    """Sets around a few centres, against all pairs."""
    rng = np.random.default_rng(3)
    for _ in range(30):
        centres = [rng.choice(400, 40, replace=False) for _ in range(4)]
        sets = []
        for k in range(40):
            own = centres[k % 4].copy()
            changed = rng.integers(0, 14)
            own[:changed] = 1000 + rng.choice(300, changed, replace=False)
            sets.append(np.unique(own).astype(np.uint64))
        label = np.arange(len(sets))
        for a, b in zip(*np.nonzero(similar_sets(sets, 75))):
            label[label == label[b]] = label[a]
        found = np.arange(len(sets))
        for a, b in SetPairs(sets).forest(75):
            found[found == found[a]] = found[b]
        assert len(set(zip(label.tolist(), found.tolist()))) == len(set(label.tolist())) == len(set(found.tolist()))


@pytest.mark.parametrize("kind", ["near copies", "shared template"])
def test_links_stay_in_proportion_to_a_group(spark, monkeypatch, kind):
    """In a group that outgrows its nodes, each document has few links, and the groups are right."""
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(3000)]
    words = rng.choices(vocabulary, k=200)
    texts = []
    for _ in range(1200):
        copy = list(words)
        if kind == "near copies":
            copy[rng.randrange(200)] = rng.choice(vocabulary)
        else:
            copy += rng.choices(vocabulary, k=80)
        texts.append(" ".join(copy))
    counted = []
    write = near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df, name: counted.append((name, write(df, name))) or counted[-1][1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = near_duplicate_groups(docs, node_size=64).collect()
    assert len({r.component_id for r in got}) == (1 if kind == "near copies" else len(texts))
    assert dict(counted)["near-duplicates-bundles"].count() < 16 * len(texts)  # one for each tree


def test_all_documents_of_a_large_node_meet(spark):
    """Documents that no further token separates are compared in full, however many they are."""
    rng = np.random.default_rng(3)
    tokens = rng.integers(0, 1 << 30, size=(40, near_duplicates.TOKENS))
    tokens[:, :2] = 7
    reps = spark.createDataFrame([(i, t.tolist()) for i, t in enumerate(tokens)], "doc_id bigint, tokens array<int>")
    nodes, _ = near_duplicates._nodes(reps, trees=1, node_size=8, levels=0, branches=2)
    met, sizes = set(), []
    for r in nodes.groupBy("node", "part").agg(F.collect_set("doc_id").alias("ids")).collect():
        met |= {(a, b) for a in r.ids for b in r.ids if a < b}
        sizes.append(len(r.ids))
    # One document is the pivot, which all others have been compared with before.
    rest = sorted({x for pair in met for x in pair})
    assert len(rest) == 39 and met == {(a, b) for a in rest for b in rest if a < b}
    assert max(sizes) < 39


def test_large_nodes_lose_no_partner(spark):
    """Similar documents meet in a large node, even if they agree in few tokens of it and the others resemble its pivot."""
    rng = np.random.default_rng(4)
    template = rng.integers(0, 1 << 30, size=near_duplicates.TOKENS)
    tokens = rng.integers(0, 1 << 30, size=(200, near_duplicates.TOKENS))
    # Made-up sketches: most agree with a template in half of their tokens, and 40 pairs only with each other.
    tokens[:120, ::2] = template[::2]
    tokens[121::2, 16:] = tokens[120::2, 16:]
    tokens[:, :2] = 7
    reps = spark.createDataFrame([(i, t.tolist()) for i, t in enumerate(tokens)], "doc_id bigint, tokens array<int>")
    defaults = {k: v.default for k, v in inspect.signature(near_duplicate_groups).parameters.items() if k in ("levels", "branches")}
    nodes, pivots = near_duplicates._nodes(reps, trees=1, node_size=16, **defaults)
    met = {(a, b) for r in nodes.groupBy("node", "part").agg(F.collect_set("doc_id").alias("ids")).collect() for a in r.ids for b in r.ids}
    tied = {x for links in pivots for r in links.collect() for x in r}
    missed = [(a, b) for a in range(200) for b in range(a) if (a, b) not in met and not {a, b} <= tied]
    # One document is the pivot, which all others have been compared with before.
    assert not missed or len(set.intersection(*map(set, missed))) == 1


def test_memory_follows_a_group_of_texts():
    """Hashing a batch of many texts takes far less memory than the batch would at once."""
    texts = pa.array([" ".join(f"w{i * k}" for k in range(300)) for i in range(8000)])
    tracemalloc.start()
    for _ in shingle_sets(texts):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes
