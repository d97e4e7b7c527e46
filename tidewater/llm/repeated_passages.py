"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text: it doubles with each byte and adds a value that
belongs to the byte.  In sixteen bits it depends on the last sixteen bytes only.  In every
stretch of ``REACH`` places the text is cut where the hash is smallest, so cuts depend on the
text nearby, and an insertion moves none but those beside it.  Beginnings of words go before
other places, which serve where no word begins, as in Chinese or encoded data.

Each chunk is compared by a 96-bit digest, taken together with the bytes that decided its
first cut and with the chunks after it, until they hold ``least_chars`` characters, since
single chunks are short enough to recur by chance.

A passage that two documents hold is found for certain if it is longer than ``least_chars``
characters by ``3 * REACH`` bytes, and usually by half of that.  At both ends of a
found passage together up to that many bytes may stay unnoticed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import mix, text_bytes
from tidewater.session import read_table

#: Places among which one cut is made, and bytes that a gear hash depends on.
REACH, GEAR_BYTES = 46, 16
#: The value of each byte in gear hashes.
GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_SPAN = "doc_id bigint, start int, stop int, digest_a bigint, digest_b int"
_PASSAGES = "doc_id bigint, passages array<struct<start: int, stop: int, first_doc_id: bigint>>"
_NO_WORD, _NO_CHARACTER = np.uint16(1 << 15), np.uint16(2**16 - 1)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte, for all places at once: sums over 2, 4, 8 and 16 bytes."""
    hashes = GEAR[data]
    n = 1
    while n < GEAR_BYTES:
        hashes[n:] += hashes[:-n] << np.uint16(n)
        n *= 2
    return hashes


def _sliding(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours."""
    n = 1
    while n < width:
        step = min(n, width - n)
        values = pick(values[:-step], values[step:])
        n += step
    return values


def cuts(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Places before which a text is cut: those with the smallest hash in some stretch of ``reach`` places.

    Before the first place nothing competes, so a passage that begins a text is cut wherever it is cut in
    other texts.  The text's own begin and end are the first and the last places.
    """
    ends = np.array([0, len(data)])
    if len(data) < reach + GEAR_BYTES:
        return ends
    # Entry k belongs to the cut after byte k + GEAR_BYTES - 1, the first one with a full hash before it.
    hashes = gear_hashes(data)[GEAR_BYTES - 1 : -1] >> np.uint16(1)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    hashes[~space[GEAR_BYTES - 1 : -1] | space[GEAR_BYTES:]] |= _NO_WORD
    hashes[data[GEAR_BYTES:] & 0xC0 == 0x80] = _NO_CHARACTER
    least = _sliding(np.minimum, np.pad(hashes, (reach - 1, 0), constant_values=_NO_CHARACTER), reach)
    # A place is cut if its hash equals the minimum of a stretch that holds it.
    highest = _sliding(np.maximum, np.pad(least, (0, reach - 1)), reach)
    places = np.flatnonzero((highest == hashes) & (hashes != _NO_CHARACTER))
    # Where a few characters repeat on and on, all these places have the same hash, and some of them will do.
    again = np.diff(places, prepend=-len(data)) <= GEAR_BYTES
    again[1:] &= hashes[places[1:]] == hashes[places[:-1]]
    if again.any():
        run = np.maximum.accumulate(np.where(again, 0, np.arange(len(places))))
        part = (places - places[run]) // max(reach // 2, 1)
        places = places[~again | (np.diff(part, prepend=0) != 0) | ~np.append(again[1:], False)]
    return np.concatenate([ends[:1], places + GEAR_BYTES, ends[1:]])


def text_spans(data: np.ndarray, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte places of the spans of one text, and the characters before each byte.

    A span is a chunk, with the bytes that decided its first cut, and as many of the next ones as make
    ``least_chars`` characters.  The last one reaches to the text's end.
    """
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum(data & 0xC0 != 0x80, out=chars[1:])
    places = cuts(data, min(REACH, least_chars))
    begins = np.maximum(places[:-1] - GEAR_BYTES, 0)
    for _ in range(3):
        begins -= data[begins] & 0xC0 == 0x80
    starts = begins[chars[begins] + least_chars <= chars[-1]]
    stops = places[np.searchsorted(chars[places], chars[starts] + least_chars)]
    if len(starts) and stops[-1] < len(data):
        starts, stops = np.append(starts, starts[-1]), np.append(stops, len(data))
    return starts, stops, chars


def _spans(least_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            bounds = offsets.tolist()
            owners, places, digests = [], [], []
            for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if b - a >= least_chars:
                    own = data[a:b]
                    starts, stops, chars = text_spans(own, least_chars)
                    view = memoryview(own)
                    digests += [blake2b(view[x:y], digest_size=12).digest() for x, y in zip(starts.tolist(), stops.tolist())]
                    owners.append(np.full(len(starts), k))
                    places.append(np.stack([chars[starts], chars[stops]]).astype(np.int32))
            if digests:
                start, stop = np.concatenate(places, axis=1)
                both = np.frombuffer(b"".join(digests), np.dtype([("a", "<i8"), ("b", "<i4")]))
                columns = [batch.column(0).take(pa.array(np.concatenate(owners)))]
                columns += [pa.array(np.ascontiguousarray(c)) for c in (start, stop, both["a"], both["b"])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "stop", "digest_a", "digest_b"])

    return run


def join_spans(start: np.ndarray, stop: np.ndarray, holder: np.ndarray) -> list[dict[str, int]]:
    """Passages without overlap; each part goes to the smallest ``holder`` of the spans over it."""
    bounds = np.unique(np.concatenate([start, stop]))
    low, high = np.searchsorted(bounds, start), np.searchsorted(bounds, stop)
    size = high - low
    under = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
    none = np.iinfo(np.int64).max  # no holder, as a greater id holds each span as well
    best = np.full(len(bounds), none)
    np.minimum.at(best, under, np.repeat(holder, size))
    begins = np.flatnonzero(np.diff(best, prepend=none))
    ends = np.append(begins[1:], len(bounds) - 1)
    return [
        {"start": int(bounds[a]), "stop": int(bounds[b]), "first_doc_id": int(best[a])} for a, b in zip(begins, ends) if best[a] != none
    ]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("first_doc_id", pa.int64())]))
        spans = (row.values for row in batch.column(1))
        joined = [join_spans(*[own.field(k).to_numpy(zero_copy_only=False) for k in range(3)]) for own in spans]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(joined, kind)], names=["doc_id", "passages"])


def repeated_passages(docs: DataFrame, least_chars: int = 100) -> DataFrame:
    """``doc_id`` and its ``passages(start, stop, first_doc_id)`` that other places hold as well.

    ``first_doc_id`` is the smallest id among the documents with the passage.  If
    other documents hold different parts of a passage, each part has a row of its
    own, which can be shorter than ``least_chars``.  Places count characters from 0.
    Only documents with such a passage have a row.  Rows without id or text have
    none; rows that repeat an id count as one document, whose passages are those of
    all its rows.
    """
    rows = docs.where("doc_id is not null").selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    # Both uses below compute the spans, as storing them takes more room than the texts.
    spans = rows.mapInArrow(_spans(least_chars), _SPAN)
    digest = ["digest_a", "digest_b"]
    shared = spans.groupBy(*digest).agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last")
    found = spans.join(shared.drop("last"), digest).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "first_doc_id")).alias("spans"))
    return found.mapInArrow(_passages, _PASSAGES)


def remove_repeated_passages(docs: DataFrame, least_chars: int = 100) -> DataFrame:
    """``docs`` with each repeated passage left only in the document with the smallest id.

    All rows and other columns stay; a text that only repeats others becomes empty.
    """
    found = repeated_passages(docs, least_chars).select(
        F.col("doc_id").alias("passage_doc_id"),
        F.filter("passages", lambda p: p["first_doc_id"] < F.col("doc_id")).alias("passage_spans"),
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(found, F.col("row.doc_id") == F.col("passage_doc_id"), "left")
    text, spans = F.col("row.text"), F.col("passage_spans")
    ends = F.concat(F.transform(spans, lambda p: p["start"]), F.array(F.length(text)))
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda p: p["stop"]))
    kept = F.array_join(F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: F.substring(text, p["a"] + 1, p["b"] - p["a"])), "")
    return joined.select(*[F.coalesce(kept, text).alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with the passages it shares and the characters it would lose."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id").join(repeated_passages(docs), "doc_id", "left")
    lost = F.aggregate(
        F.filter("passages", lambda p: p["first_doc_id"] < F.col("doc_id")), F.lit(0), lambda n, p: n + p["stop"] - p["start"]
    )
    return found.select("doc_id", F.col("passages").isNotNull().alias("repeats"), F.coalesce(lost, F.lit(0)).alias("removed_chars"), "passages")
