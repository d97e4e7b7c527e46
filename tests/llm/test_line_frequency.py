"""Base statistics and line counts against a plain version."""

from __future__ import annotations

import random
import re

from tidewater.llm.line_frequency import clean_documents, judge_documents

SCHEMA = "doc_id bigint, text string, source string, n_words int, host string"


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)


def made_rows() -> list[tuple]:
    """Made-up texts: shared lines on host "a", copies of one text, and odd ones."""
    rng = random.Random(6)
    line = lambda n: " ".join(rng.choice(["a", "be", "sea", "dé", "#x", "$5", "zoo9"]) + str(rng.randrange(40)) for _ in range(n))
    texts = [line(rng.randint(1, 150)) + "\n" + line(5) for _ in range(40)]
    texts += [" ".join([line(4)] * rng.randint(2, 30)) for _ in range(10)]
    texts += [f"{line(60)}\nRead more  in 20{k}!\n\tread more  in 1999! " for k in range(10, 20)]
    menu = " ".join(f"{a}{b}" for a in "abcdefghijkl" for b in "mnopqrstuvwx")
    texts += [f"{line(20)}\n{menu}" for _ in range(12)]
    texts += [line(80)] * 9 + [None, "", " \n\t", "a b a b a b a b", "\x0b\f a\r\n\n a b  c", "x" * 50_000, "a b c " * 4000]
    return [(k, t, "a" if k % 3 else None, k, "h") for k, t in enumerate(texts)]


def test_statistics_and_verdicts(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: r for r in judge_documents(docs, most_texts=3).collect()}
    assert len(got) == len(rows)
    normal = lambda s: re.sub(r"\d", "0", s).strip(" \t\x0b\f\r").lower().replace("\t", " ")
    texts = {(s, t) for _, t, s, *_ in rows if t}
    for k, text, source, *_ in rows:
        r, wanted = got[k], statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == wanted, k
        lines = [s for s in (text or "").split("\n") if s.strip(" \t\x0b\f\r")]
        often = [s for s in lines if sum(h == source and normal(s) in map(normal, t.split("\n")) for h, t in texts) > 3]
        assert r.kept == (not wanted[-1] and 2 * sum(map(len, often)) <= sum(map(len, lines))), k
    assert any(r.frequent_lines and r.kept for r in got.values()) and any(not r.kept and not r.base_failed for r in got.values())
    cleaned = {r.doc_id: r for r in clean_documents(docs, most_texts=3).collect()}
    assert set(cleaned) == {k for k, r in got.items() if r.kept}
    assert all(r.n_words == r.doc_id and (r.text == rows[r.doc_id][1]) == (not got[r.doc_id].frequent_lines) for r in cleaned.values())


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, "a", 1, "h")] * 5 + [(None, None, None, None, None)], SCHEMA)
    assert sorted(r.kept for r in judge_documents(docs, most_texts=1).collect()) == [False] + [True] * 5
    assert clean_documents(docs, 1).count() == 5 and clean_documents(docs.limit(0)).collect() == []


def test_small_and_large_hosts_are_judged_alike(spark):
    """A tenth of each host's texts share a menu, and a hundredth share a notice."""
    rows = []
    for host, size in (("small", 60), ("large", 1200)):
        for k in range(size):
            name = "".join(chr(97 + int(c)) for c in str(k))
            own = " ".join(f"{host}-{name}-{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60))
            rows.append((len(rows), own + "\nHome | News | About" * (k % 10 == 0) + "\nClosed on Sundays" * (k % 100 == 1), host, k, "h"))
    texts = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {k: t.replace("\nHome | News | About", "") for k, t, *_ in rows}
