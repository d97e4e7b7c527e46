"""Near-duplicate documents by a chosen-path similarity join on word shingles.

The join follows Christiani and Pagh ("Set similarity search beyond MinHash",
STOC 2017) and Christiani, Pagh and Sivertsen ("Scalable and robust set
similarity join", ICDE 2018):

1. Every document gets minwise tokens of its five-word shingles.  Documents
   with equal shingle sets form one class, and one of each class goes on.
2. In each of ``trees`` independent trees a document follows a path given by its
   minwise tokens.  Documents that end in one node are compared.
3. In a node with more than ``node_size`` documents, all are compared with one of them,
   the pivot.  Those close to it are done, as whatever resembles them resembles the pivot
   too.  So a large group of near copies costs one link each.  The others are cut into
   parts of that size, and every two parts are compared, so that all documents meet.
   Only parts whose documents are all linked to the pivot, and so to each other, needn't meet.
4. Nodes compare minwise tokens against a lower bound far below the wanted
   similarity (``loose``), which only bundles documents into clusters.
5. Within each cluster the full shingle sets are compared and only links of the
   wanted similarity stay.  A large cluster is cut into blocks, and every pair of
   blocks is a task of its own.  Documents that are already linked are compared only
   with those that may add something.
6. Connected components of those links are the groups.

A pair at similarity 0.75 shares no node of 16 trees with a probability of
2e-6.  No partner, candidate or group is ever capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import mix, shingle_sets
from tidewater.operators.components import connected_components
from tidewater.session import materialize, read_table

TOKENS = 64
_SEEDS = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
_FLIP, _SCALE = _SEEDS[:TOKENS], _SEEDS[TOKENS:] | np.uint32(1)

#: Equal tokens that make a document close to a pivot, and those that link it to one.  Two documents with
#: 36 equal tokens, one of them close, are both linked to the pivot; at similarity 0.75 they have 48 on average.
_CLOSE, _PIVOT_LEAST = 54, 26

#: What a node knows of each document.  ``bundle`` is a pivot that it is linked to, or else itself.
_MEMBER = ["doc_id", "tokens", "bundle"]

_SKETCH = "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, tokens array<int>"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit digest of the set and minwise tokens of each text."""
    for batch in batches:
        for first, sets, starts in shingle_sets(batch.column(1)):
            n = len(starts) - 1
            tokens = np.zeros((n, TOKENS), dtype=np.uint32)
            digests = np.zeros((2, n), dtype=np.uint64)
            filled = np.flatnonzero(starts[:-1] < starts[1:])
            if len(filled):
                at, short = starts[:-1][filled], sets.astype(np.uint32)
                for k in range(TOKENS):
                    tokens[filled, k] = np.minimum.reduceat((short ^ _FLIP[k]) * _SCALE[k], at)
                digests[0, filled] = np.add.reduceat(mix(sets), at)
                digests[1, filled] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), at)
            rows = pa.ListArray.from_arrays(
                np.arange(0, (n + 1) * TOKENS, TOKENS, dtype=np.int32), pa.array(tokens.ravel().view(np.int32))
            )
            columns = [batch.column(0).slice(first, n), pa.array(np.diff(starts)), *map(pa.array, digests.view(np.int64)), rows]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest_a", "digest_b", "tokens"])


def _forest(n: int, linked_to: Callable[[int, int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what belongs together among ``n`` things, each linked once to its root.

    ``linked_to(k, root, waiting)`` gives those of ``waiting`` that are linked to ``k``, a thing
    reached from ``root``.
    """
    waiting = np.arange(n)
    while len(waiting):
        root, waiting = int(waiting[0]), waiting[1:]
        reached = [root]
        while reached and len(waiting):
            k = reached.pop()
            new = linked_to(k, root, waiting)
            waiting = np.setdiff1d(waiting, new, assume_unique=True)
            for x in new.tolist():
                yield x, root
                reached.append(x)


def _loose_links(least: int):
    """For each node: links that bundle documents agreeing in at least ``least`` minwise tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ends = members.offsets.to_numpy()
            ids = members.values.field(0).to_numpy(zero_copy_only=False)
            bundle = members.values.field(2).to_numpy(zero_copy_only=False)
            tokens = members.values.field(1)
            flat = tokens.values.to_numpy()[tokens.offsets[0].as_py() :].reshape(-1, TOKENS) if len(tokens) else None
            # In this order nodes that share documents mostly share their root, and so their links.
            rank = mix(ids.view(np.uint64))
            src, dst = [], []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                order = a + np.argsort(rank[a:b])
                own = flat[order]
                for x, y in _forest(b - a, lambda k, _, rest: rest[(own[rest] == own[k]).sum(axis=1) >= least]):
                    if bundle[order[x]] != bundle[order[y]]:
                        src.append(bundle[order[x]])
                        dst.append(bundle[order[y]])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by the bytes of its sorted shingle set."""
    for batch in batches:
        for first, sets, starts in shingle_sets(batch.column(batch.num_columns - 1)):
            n = len(starts) - 1
            packed = pa.array([sets[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
            kept = [batch.column(k).slice(first, n) for k in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, packed], names=[*batch.schema.names[:-1], "shingles"])


class SetPairs:
    """Similarities among arrays of distinct values."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(s) for s in sets], dtype=np.int64)
        owner = np.repeat(np.arange(len(sets)), self._sizes)
        _, self._value = np.unique(np.concatenate(sets), return_inverse=True)
        self._holders = owner[np.argsort(self._value, kind="stable")]
        self._first = np.concatenate([[0], np.cumsum(np.bincount(self._value))])
        self._ends = np.concatenate([[0], np.cumsum(self._sizes)])

    def shared(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the intersection and of the union of set ``k`` with each set."""
        own = self._value[self._ends[k] : self._ends[k + 1]]
        counts = self._first[own + 1] - self._first[own]
        at = np.repeat(self._first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(self._holders[at], minlength=len(self._sizes))
        return both, self._sizes[k] + self._sizes - both

    def forest(self, percent: int) -> Iterator[tuple[int, int]]:
        """Links that connect sets with ``100 * intersection >= percent * union``, directly or over others.

        Distances (1 less the similarity) obey the triangle inequality: a set within reach of ``k``
        is at most that much further from the root than ``k`` is.  Others needn't be compared.
        """
        reach = 1 - percent / 100 + 1e-9
        apart = np.zeros(0)

        def linked_to(k: int, root: int, waiting: np.ndarray) -> np.ndarray:
            nonlocal apart
            if k != root:
                waiting = waiting[apart[waiting] <= apart[k] + reach]
                if not len(waiting):
                    return waiting
            both, union = self.shared(k)
            if k == root:
                apart = 1 - both / union
            return waiting[100 * both[waiting] >= percent * union[waiting]]

        return _forest(len(self._sizes), linked_to)


def _confirmed_links(percent: int):
    """For each block of a cluster: links between documents whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for members in batch.column(0):
                ids = members.values.field(0).to_pylist()
                sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in members.values.field(1)]
                for x, y in SetPairs(sets).forest(percent):
                    src.append(ids[x])
                    dst.append(ids[y])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return run


def _part_pairs(own: Column, parts: Column, linked: Column | None = None) -> Column:
    """Pairs ``(low, high)`` of parts in which a member of part ``own`` meets those of all ``parts``.

    The last ``linked`` parts needn't meet each other.
    """
    free = parts if linked is None else parts - linked
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda k: ((k != own) | (parts == 1)) & (F.least(k, own) < free))
    return F.transform(others, lambda k: F.struct(F.least(k, own).alias("low"), F.greatest(k, own).alias("high")))


def _around_pivots(large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between the documents of large nodes and their node's pivot, and who isn't close to it."""
    # The same pivot in most trees, as it comes first in all nodes that hold it.
    first = F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id", "tokens")).alias("pivot")
    equal = F.size(F.filter(F.zip_with("tokens", "pivot.tokens", lambda a, b: a == b), lambda same: same))
    compared = materialize(
        large.join(large.groupBy("node").agg(first), "node").select(*_MEMBER, "node", F.col("pivot.doc_id").alias("pivot"), equal.alias("equal")),
        "near-duplicates-pivots",
    )
    linked = F.col("equal") >= _PIVOT_LEAST
    links = compared.where(linked & (F.col("doc_id") != F.col("pivot"))).select(F.col("doc_id").alias("src"), F.col("pivot").alias("dst"))
    apart = compared.where(F.col("equal") < _CLOSE).withColumn("linked", linked).withColumn(
        "bundle", F.when(linked, F.col("pivot")).otherwise(F.col("bundle"))
    )
    return links, apart


def _nodes(reps: DataFrame, trees: int, node_size: int, levels: int, branches: int) -> tuple[DataFrame, list[DataFrame]]:
    """``(node, part, doc_id, tokens, bundle)``: who meets whom at the ends of the chosen paths; and links to pivots."""

    def met(paths: DataFrame) -> DataFrame:
        counts = paths.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return paths.join(counts, "node")

    pairs = F.array(*[
        F.xxhash64(F.lit(t), F.col("tokens")[2 * t], F.col("tokens")[2 * t + 1]) for t in range(trees)
    ])
    here = met(reps.select("doc_id", F.explode(pairs).alias("node")))
    own = reps.select("doc_id", "tokens", F.col("doc_id").alias("bundle"))
    here = materialize(here.join(own, "doc_id"), "near-duplicates-nodes")
    whole = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    found, links = here.where(F.col("n") <= node_size).select("node", F.explode(whole).alias("part"), *_MEMBER), []
    for level in range(levels + 1):
        large = here.where(F.col("n") > node_size)
        if large.isEmpty():
            break
        near, apart = _around_pivots(large)
        links.append(near)
        if level == levels:
            found = found.unionByName(_parts(apart, node_size))
            break
        picked = [F.pmod(F.xxhash64("node", F.lit(level), F.lit(b)), F.lit(TOKENS)).cast("int") for b in range(branches)]
        further = F.array(*[F.xxhash64("node", p, F.element_at("tokens", p + 1)) for p in picked])
        here = materialize(met(apart.select(*_MEMBER, F.explode(further).alias("node"))), "near-duplicates-nodes")
        found = found.unionByName(here.where(F.col("n") <= node_size).select("node", F.explode(whole).alias("part"), *_MEMBER))
    return found, links


def _parts(apart: DataFrame, node_size: int) -> DataFrame:
    """``(node, part, doc_id, tokens, bundle)``: all of a node meet, but those linked to its pivot only meet the others."""
    size = lambda linked: F.ceil(F.count_if(linked) / node_size).cast("int")
    sizes = apart.groupBy("node").agg(size(~F.col("linked")).alias("free"), size(F.col("linked")).alias("tied")).where("free > 0")
    own = F.when(F.col("linked"), F.col("free") + F.pmod(F.xxhash64("doc_id", "node"), F.col("tied"))).otherwise(
        F.pmod(F.xxhash64("doc_id", "node"), F.col("free"))
    ).cast("int")
    places = _part_pairs(own, F.col("free") + F.col("tied"), F.col("tied"))
    return apart.join(sizes, "node").select("node", F.explode(places).alias("part"), *_MEMBER)


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    trees: int = 16,
    node_size: int = 1024,
    levels: int = 0,
    branches: int = 2,
    loose: float = 0.45,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document of ``docs(doc_id, text)``.

    Two documents are linked if their sets of distinct five-word shingles have
    ``100 * intersection >= percent * union``.  ``component_id`` is the smallest
    ``doc_id`` reachable over links; that document is kept.  A text with one to
    four words counts as one shingle.  Null and empty texts have no shingles and
    are linked with nothing.  A ``doc_id`` that occurs in several rows counts
    once, with its longest text.  Rows without ``doc_id`` are linked with nothing
    and come back with a null ``component_id``, kept.  Other columns are ignored.

    All documents of a large node are compared.  With ``levels`` above 0 it is split that often by
    ``branches`` further tokens instead, which is faster where very many texts share a template, but
    misses more links.
    """
    spark = docs.sparkSession
    sketched = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_sketches, _SKETCH)
    sketches = materialize(sketched, "near-duplicates-sketches")
    nameless = sketches.where("doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")
    )
    sizes = sketches.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.struct("n_shingles", "digest_a", "digest_b")).alias("s")
    ).select("doc_id", "s.*")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("n_shingles", "digest_a", "digest_b").agg(
        F.min(F.struct("doc_id", "tokens")).alias("r")
    )
    reps = materialize(classes.select("r.*", "n_shingles", "digest_a", "digest_b"), "near-duplicates-classes")

    members = F.collect_list(F.struct(*_MEMBER)).alias("members")
    nodes, pivots = _nodes(reps, trees, node_size, levels, branches)
    bundled = nodes.groupBy("node", "part").agg(members).where(F.size("members") > 1).select("members").mapInArrow(
        _loose_links(int(loose * TOKENS)), "src bigint, dst bigint"
    )
    bundled = reduce(DataFrame.union, pivots, bundled)
    clusters = _components(materialize(bundled.distinct(), "near-duplicates-bundles"))
    links = materialize(_confirm(docs, reps, clusters, percent, block_shingles), "near-duplicates-links")
    groups = _components(links)

    by_class = reps.join(groups, "doc_id", "left").select(
        "n_shingles", "digest_a", "digest_b", F.coalesce("component", "doc_id").alias("component_id")
    )
    labelled = sizes.join(by_class, ["n_shingles", "digest_a", "digest_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return labelled.withColumn("kept", F.col("doc_id") == F.col("component_id")).unionByName(nameless)


def _components(links: DataFrame) -> DataFrame:
    """``(doc_id, component)`` of every document that has a link."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(ends, links).withColumnRenamed("id", "doc_id")


def _confirm(docs: DataFrame, reps: DataFrame, clusters: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links of the wanted similarity inside each cluster, from the full sets."""
    sized = clusters.join(reps.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = sized.join(blocks, "component").select("doc_id", "n_shingles", "component", _part_pairs(own, F.col("blocks")).alias("places"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sets = placed.join(texts, "doc_id").select("doc_id", "n_shingles", "component", "places", "text").mapInArrow(
        _sets, "doc_id bigint, n_shingles bigint, component bigint, places array<struct<low:int,high:int>>, shingles binary"
    )
    right = sets.where(F.length("shingles") == 8 * F.col("n_shingles"))
    grouped = right.select("component", F.explode("places").alias("place"), "doc_id", "shingles").groupBy(
        "component", "place"
    ).agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members"))
    return grouped.select("members").mapInArrow(_confirmed_links(percent), "src bigint, dst bigint")


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they were.

    Takes the settings of :func:`near_duplicate_groups`.  Rows without ``doc_id``
    stay; of rows that repeat a ``doc_id`` one stays.
    """
    kept = near_duplicate_groups(docs, **settings).where("kept and doc_id is not null").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole table ``documents``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
