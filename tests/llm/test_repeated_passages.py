"""Planted passages are found, shifted or not, and nothing else is."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np

from tidewater.llm.repeated_passages import GEAR, GEAR_BYTES, REACH, cuts, gear_hashes, join_spans, remove_repeated_passages, repeated_passages

SCHEMA = "doc_id bigint, text string, start int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéo", k=rng.randint(2, 9))) for _ in range(n))


def test_planted_passages(spark):
    rng = random.Random(4)
    passage, copy = words(rng, 55), words(rng, 300)
    rows = [(k, words(rng, rng.randint(1, 200)), k) for k in range(60)]
    rows += [(100 + k, f"{words(rng, k * 7)} {passage} {words(rng, 20)}", k) for k in range(25)]
    rows += [(200 + k, copy, k) for k in range(3)] + [(300, None, 1), (301, "", 1), (None, copy, 1), (302, "x" * 100_000, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r.doc_id: r.passages for r in repeated_passages(docs).collect()}
    assert set(found) == {*range(100, 125), 200, 201, 202}
    assert all(p[0].first_doc_id == (100 if k < 200 else 200) for k, p in found.items())
    kept = {r.doc_id: r for r in remove_repeated_passages(docs).collect() if r.doc_id is not None}
    texts = {k: t for k, t, _ in rows}
    assert len(kept) == len(rows) - 1 and all(kept[k].start == s for k, _, s in rows if k is not None)
    assert all(kept[k].text == texts[k] for k in texts if k is not None and k not in range(101, 125) and k not in (201, 202))
    assert len(kept[201].text) < 24 and len(kept[202].text) < 24
    for k in range(101, 125):
        before, after = texts[k].split(passage)
        assert kept[k].text.startswith(before) and kept[k].text.endswith(after) and len(kept[k].text) < len(texts[k]) - 100


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(docs).collect() == [] and remove_repeated_passages(docs).collect() == []


def lost(docs) -> dict[int, int]:
    """Characters of each document that one with a smaller id holds."""
    return {r.doc_id: sum(p.stop - p.start for p in r.passages if p.first_doc_id < r.doc_id) for r in repeated_passages(docs).collect()}


def test_two_documents_at_many_offsets(spark):
    rng = random.Random(8)
    passages = [words(rng, 50) for _ in range(150)]
    rows = [(1000 * n + k, f"{words(rng, rng.randrange(90))} {p} {words(rng, rng.randrange(90))}", 0) for n in (0, 1) for k, p in enumerate(passages)]
    found = lost(spark.createDataFrame(rows, SCHEMA))
    assert set(found) == {k for k, *_ in rows}
    texts = {k: t for k, t, _ in rows}
    for k, p in enumerate(passages):
        (before, after), (other_before, other_after) = texts[k].split(p), texts[1000 + k].split(p)
        around = len(commonprefix([before[::-1], other_before[::-1]])) + len(commonprefix([after, other_after]))
        assert found[k] == 0 and 100 <= found[1000 + k] <= len(p) + around


def test_gear_hash_rolls():
    data = np.frombuffer(words(random.Random(6), 40).encode(), dtype=np.uint8)
    value, rolled = 0, []
    for byte in data.tolist():
        value = (2 * value + int(GEAR[byte])) % 2**16
        rolled.append(value)
    assert gear_hashes(data).tolist() == rolled


def test_cuts_depend_on_the_text_around_only():
    data = np.frombuffer(words(random.Random(1), 500).encode(), dtype=np.uint8)
    whole = cuts(data)
    assert np.diff(whole)[1:-1].max() <= REACH
    for cut in range(100, 200):
        part = cuts(data[cut:-cut]) + cut
        inside = (whole >= cut + REACH + GEAR_BYTES) & (whole < len(data) - cut - REACH)
        assert set(whole[inside]) == {p for p in part if cut + REACH + GEAR_BYTES <= p < len(data) - cut - REACH}


def test_against_all_common_substrings(spark):
    """On small texts: long common passages are found, and all that is found is common."""
    rng = random.Random(12)
    shared = [words(rng, rng.randrange(12, 70)) for _ in range(12)]
    texts = {k: " ".join(rng.choice([words(rng, rng.randrange(1, 30)), rng.choice(shared)]) for _ in range(4)) for k in range(40)}
    found = {r.doc_id: r.passages for r in repeated_passages(spark.createDataFrame([(k, t, 0) for k, t in texts.items()], SCHEMA)).collect()}
    sure = 100 + 3 * REACH
    for k, text in texts.items():
        others = [t for n, t in texts.items() if n != k]
        held = [any(text[a : a + sure] in t for t in others) for a in range(len(text) - sure + 1)]
        assert k in found or not any(held)
        marked = {c for p in found.get(k, []) for c in range(p.start, p.stop)}
        assert all(marked & set(range(a, a + sure)) for a, h in enumerate(held) if h)
        for p in found.get(k, []):
            assert text[p.start : p.stop] in texts[p.first_doc_id] and p.first_doc_id <= k


def test_text_without_spaces(spark):
    rng = random.Random(3)
    for letters, size in (("的一是不了人我在有他这为之大来以个中上们", 200), ("ABCDEFGHabcdefgh0123456789+/", 300)):
        text = lambda n: "".join(rng.choices(letters, k=n))
        passages = [text(size) for _ in range(40)]
        rows = [(100 * n + k, text(rng.randrange(300)) + p + text(rng.randrange(300)), 0) for n in (0, 1) for k, p in enumerate(passages)]
        found = lost(spark.createDataFrame(rows, SCHEMA))
        assert len(found) == 80 and all(found[100 + k] >= 100 for k in range(40))


def test_parts_with_different_holders_make_one_passage(spark):
    rng = random.Random(5)
    rows = []
    for k in range(0, 300, 10):
        parts = [words(rng, 25) for _ in range(3)]
        held = [parts[:2], parts[1:], parts]
        rows += [(k + n, " ".join([words(rng, rng.randrange(1, 60)), *own, words(rng, 30)]), len(" ".join(own))) for n, own in enumerate(held)]
    found = {r.doc_id: r.passages for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, _, size in rows[2::3]:
        own = found[k]
        assert {p.first_doc_id for p in own} == {k - 2, k - 1}
        assert all(a.stop == b.start for a, b in zip(own, own[1:])) and own[-1].stop - own[0].start > size - 3 * REACH


def test_each_part_goes_to_its_smallest_holder():
    start, stop, holder = np.array([0, 30, 60, 300]), np.array([110, 140, 170, 400]), np.array([4, 2, 7, 4])
    joined = [tuple(p.values()) for p in join_spans(start, stop, holder)]
    assert joined == [(0, 30, 4), (30, 140, 2), (140, 170, 7), (300, 400, 4)]
