"""The stages of the corpus pipeline on odd rows, one after the other as in a run."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tokens int"
# Made up for the test; the extra column has the name of one that a stage works with.
CLEAN = "The harbour lies north of the old town and can be reached on foot in twenty minutes from the station. "
ROWS = [
    (1, CLEAN, "en", "a", 1, 7), (2, CLEAN, "en", "a", 1, 7), (3, CLEAN.upper(), "en", "b", 1, 7), (4, None, None, None, None, None), (5, "", "en", "a", 0, 7),
    (6, "Call 319-555-2132 or write to anna.bell42@mail.example.com about the flat with two rooms.", "en", "b", 1, 7),
    (7, "word " * 30_000, "en", "b", 1, 7), (8, "Ein kurzer Text über das Wetter in den Bergen.", "de", "c", 1, 7),
]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "empty table"])
def test_stages_in_turn(spark, sf_small, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf_small), "test")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "pieces":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    if not rows:
        assert not any(kept.values())
        return
    assert set(kept["toxicity"]) == {r[0] for r in rows}
    assert set(kept["near-duplicates"]) == {1, 4, 5, 6, 7, 8}
    assert kept["personal data"][4].text is None and kept["personal data"][1].text == CLEAN
    assert "555-2132" not in kept["personal data"][6].text and kept["personal data"][6].text.endswith("about the flat with two rooms.")
    assert set(kept["mixture"]) <= set(kept["personal data"]) and kept["pieces"].keys() == kept["mixture"].keys()
    assert all(r.exact for r in kept["pieces"].values())
