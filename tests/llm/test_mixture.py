"""Budgets against a plain recursive version, and the texts that a mixture takes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tidewater.llm import mixture
from tidewater.llm.mixture import LEVELS, WEIGHTS, mix_documents, mixture_plan

SCHEMA = "doc_id bigint, text string, lang string, source string, rate int, row string"


def made_rows(n: int) -> list[tuple]:
    """Made-up texts: one source holds a third of them."""
    rng = random.Random(3)
    rows = []
    for k in range(n):
        text = " ".join(["word"] * rng.choice([0, 1, 5, 20, 500]))
        source = "big" if k % 3 == 0 else rng.choice(["a", "b", "c", None])
        rows.append((k, text or None, rng.choice(["en", "de", "fr", None]), source, k, "x"))
    return rows


def deal(budget: float, nodes: dict, most, weight) -> dict:
    """Fill children one by one, least room for their weight first."""
    out, left, total = {}, budget, sum(weight(n) for n in nodes)
    for n in sorted(nodes, key=lambda n: most(n) / weight(n)):
        out[n] = min(most(n), left * weight(n) / total)
        left, total = left - out[n], total - weight(n)
    return out


def expected_budgets(leaves: dict[tuple, int], share: float, epochs: int) -> dict[tuple, float]:
    budgets = {(): sum(leaves.values()) * min(share, epochs)}
    for k, level in enumerate(LEVELS):
        following = {}
        for parent, budget in budgets.items():
            nodes = {leaf[: k + 1] for leaf in leaves if leaf[:k] == parent}
            room = lambda n: epochs * sum(t for leaf, t in leaves.items() if leaf[: k + 1] == n)
            following |= deal(budget, nodes, room, lambda n: WEIGHTS.get(level, {}).get(n[-1], 1.0))
        budgets = following
    return budgets


@pytest.mark.parametrize("share,epochs,part", [(0.5, 1, 10_000), (0.8, 4, 7), (9.0, 2, 10_000), (1.7, 3, 3)])
def test_budgets_and_prefixes(spark, monkeypatch, share, epochs, part):
    monkeypatch.setattr(mixture, "PART_TEXTS", part)
    docs = spark.createDataFrame(made_rows(400), SCHEMA)
    plan = {tuple(r[k] for k in LEVELS): r for r in mixture_plan(docs, WEIGHTS, share, epochs, 11).collect()}
    wanted = expected_budgets({k: r.tokens for k, r in plan.items()}, share, epochs)
    assert {k: r.budget for k, r in plan.items()} == pytest.approx(wanted)
    taken, per_epoch = defaultdict(int), defaultdict(list)
    for r in mix_documents(docs, budget_share=share, max_epochs=epochs, with_epoch=True).collect():
        words = len((r.text or "").split())
        leaf = ("long" if len(r.text or "") >= 2000 else "short", r.lang or "", r.source or "")
        taken[leaf] += words
        per_epoch[r.mixture_epoch].append(r.doc_id)
    for leaf, budget in wanted.items():
        # One text more would have gone over the budget.
        assert budget - 500 <= taken[leaf] <= budget + 1e-6 * budget
    assert all(len(set(ids)) == len(ids) for ids in per_epoch.values())


def test_columns_and_repeated_rows(spark):
    rows = [(1, "one two", "en", "a", 1, "x")] * 2 + [(None, "three", None, None, None, None), (2, None, "en", "a", 1, "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    everything = mix_documents(docs, budget_share=1.0)
    assert everything.schema == docs.schema and everything.count() == 4
    assert mix_documents(docs.limit(0)).collect() == []
