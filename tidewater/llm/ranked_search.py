"""Ranked lexical search with the Best Position Algorithm.

After Akbarinia, Pacitti and Valduriez, "Best position algorithms for top-k queries" (VLDB 2007).
Each term has an impact list: the documents that hold it, the greatest impact first.

1. One pass over the texts keeps, for each document, its length and how often it has each term that
   some item asks for.  From these come the weights of all terms, over all documents.
2. Each task builds impact lists for its own documents, some millions of entries at a time, and
   searches them for every item.  It reads on from the first position of each list that it hasn't
   seen.  A document met for the first time is scored in full by direct accesses, which mark its
   positions in all other lists as seen as well.
3. A document that hasn't been met stands, in each list, at or behind the first unseen position.
   So once the impacts there add up to less than the k-th best score, the item is done.  Equal
   scores don't end it, as a smaller id may still come.

Items are taken in blocks of bounded size, and each block is searched in all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.topk import top_k_per_group
from tidewater.session import materialize, read_table

#: Bytes of item texts that are searched for together, and entries of the lists that a task holds at once.
ITEM_BYTES, ENTRIES = 8 << 20, 2_000_000

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
_TERM_BYTES = bytes(
    c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
_ENTRIES = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
_FOUND = "item_id bigint, doc_id bigint, score bigint"


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8: runs of letters and digits, and of anything beyond ASCII."""
    return text.translate(_TERM_BYTES).split() if text else []


def _counted(numbers: dict[bytes, int]):
    """Number of terms of each text, and how often it has each term of ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                lengths, found = [], []
                for text in rows.column(1).cast(pa.binary()):
                    words = terms(text.as_py())
                    counts = Counter(map(numbers.get, words))
                    counts.pop(None, None)
                    lengths.append(len(words))
                    found.append(counts)
                ends = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
                lists = [pa.array([x for counts in found for x in part(counts)], pa.int32()) for part in (Counter.keys, Counter.values)]
                columns = [rows.column(0), pa.array(lengths, pa.int64()), *[pa.ListArray.from_arrays(ends, x) for x in lists]]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    return run


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ImpactLists:
    """Impact lists of some documents.

    ``entries`` are (document, term, impact), ordered by document; ``place`` is where an entry stands
    when the lists are laid out one after the other.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.ids, self.term, self.impact = ids, term, impact
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((ids[owner], -impact, term))
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.owner, self.ranked = owner[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.weights = np.zeros(n_terms, dtype=np.int64)
        # The last search that met a document, and that saw an entry.
        self.met, self.seen, self.search = np.zeros(len(ids), np.int64), np.zeros(len(order), np.int64), 0

    def _unseen(self, at: int, end: int) -> int:
        """The first position from ``at`` that the present search hasn't seen."""
        while at < end:
            seen = self.seen[at : min(at + 512, end)] == self.search
            if not seen.all():
                return at + int(seen.argmin())
            at += len(seen)
        return end

    def _scores(self, docs: np.ndarray) -> np.ndarray:
        """Full scores by direct accesses, which mark all positions of the documents as seen."""
        starts, ends = self.first[docs], self.first[docs + 1]
        entries = _ranges(starts, ends)
        self.seen[self.place[entries]] = self.search
        return np.add.reduceat(self.weights[self.term[entries]] * self.impact[entries], np.cumsum(ends - starts) - (ends - starts))

    def best(self, asked: np.ndarray, weights: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
        """The ``k`` best of ``known`` and these documents, as rows ``(-score, id)`` in order."""
        self.search += 1
        self.weights[asked] = weights
        at, ends, step = self.starts[asked], self.starts[asked + 1], 16
        while True:
            open_lists = at < ends
            at, ends, weights = at[open_lists], ends[open_lists], weights[open_lists]
            bound = int((weights * self.ranked[at]).sum())
            if not bound or (len(known) == k and bound < -known[-1, 0]):
                break
            docs = np.unique(self.owner[_ranges(at, np.minimum(at + step, ends))])
            docs = docs[self.met[docs] != self.search]
            self.met[docs] = self.search
            scores = self._scores(docs)
            enough = scores >= (-known[-1, 0] if len(known) == k else 1)
            if enough.any():
                known = np.concatenate([known, np.column_stack([-scores[enough], self.ids[docs[enough]]])])
                known = known[np.lexsort((known[:, 1], known[:, 0]))[:k]]
            at = np.array([self._unseen(a, e) for a, e in zip(at.tolist(), ends.tolist())], dtype=np.int64)
            step *= 2
        self.weights[asked] = 0
        return known


def _search(items: list[tuple[int, np.ndarray, np.ndarray]], n_terms: int, n_docs: int, length: int, k: int):
    """The ``k`` best documents of each item among those of a task."""

    def lists(batches: list[pa.RecordBatch]) -> ImpactLists:
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, n = (rows.column(c).to_numpy() for c in ("doc_id", "n"))
        term, count = (rows.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        sizes = np.diff(rows.column("terms").combine_chunks().offsets.to_numpy())
        norm = np.repeat(100 - 25 + 25 * n * n_docs // length, sizes)
        return ImpactLists(ids, sizes, term, 1_000_000_000 * count // (1000 * count + 12 * norm), n_terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.zeros((0, 2), dtype=np.int64)] * len(items)
        waiting, entries = [], 0

        def searched() -> list[np.ndarray]:
            own = lists(waiting)
            return [own.best(asked, weights, k, found) for (_, asked, weights), found in zip(items, known)]

        for batch in batches:
            waiting.append(batch)
            entries += len(batch.column(2).flatten())
            if entries >= ENTRIES:
                known, waiting, entries = searched(), [], 0
        if entries:
            known = searched()
        ids = np.repeat([item for item, *_ in items], list(map(len, known))).astype(np.int64)
        found = np.concatenate(known) if known else np.zeros((0, 2), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found[:, 1]), pa.array(-found[:, 0])], names=["item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, items: dict[int, Counter], k: int) -> DataFrame:
    """The best documents of some items, as each task found them."""
    numbers = {term: number for number, term in enumerate(sorted(set().union(*items.values())))}
    entries = materialize(docs.mapInArrow(_counted(numbers), _ENTRIES), "search-entries")
    size = entries.where("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("length")).first()
    # One row for each term of the items.
    held = dict(entries.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * size.docs + 2) / (2 * held.get(t, 0) + 1))) for t in numbers.values()}
    asked = []
    for item, counts in items.items():
        known = {numbers[t]: c * weight[numbers[t]] for t, c in counts.items() if numbers[t] in held and weight[numbers[t]]}
        if known:
            asked.append((item, np.array(list(known), dtype=np.int64), np.array(list(known.values()), dtype=np.int64)))
    search = _search(asked, len(numbers), size.docs, size.length or 1, k)
    return entries.where(F.size("terms") > 0).mapInArrow(search, _FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores for each item.

    A score adds up, over the terms of the item with repeats, the term's weight (the rarer, the
    higher) times its impact, which grows with its occurrences and falls with the document's length.
    Only scores above 0 count; equal scores go to the smaller id.

    Null and empty texts have no terms, so such documents aren't found and such items find nothing.
    Rows without id don't take part.  A document id in several rows stands for several documents.  Of
    an item id in several rows, the last text in order counts.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    asked = items.where("item_id is not null").groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.max("text").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = []
    for block in range(blocks):
        # About ITEM_BYTES of texts in each block.
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        counts = {r.item_id: Counter(terms((r.text or "").encode())) for r in rows}
        if any(counts.values()):
            found.append(_search_block(texts, counts, k))
    if not found:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best = top_k_per_group(reduce(DataFrame.union, found), ["item_id"], [F.col("score").desc(), F.col("doc_id").asc()], k, "rank")
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each item of ``benchmark`` best."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
