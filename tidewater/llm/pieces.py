"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer is compiled from a model's vocabulary and composed with each
input in three layers: the normaliser maps a space to its marker and puts one
marker before the text, the pieces read one or more characters, and byte
fallback spells any other character as UTF-8 bytes.  A trie of all pieces gives
the arcs for an input.

In a vocabulary built by merging pairs, a segmentation is right if merging would
leave the border between every two neighbouring pieces alone.  An arc from one
piece to the next therefore weighs nothing if that holds, and infinity if not
(compare Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).  It
follows from the merges that made the two pieces, taken back from the last one on.
The shortest path in the tropical semiring is then the encoding, and it is the
only one of finite weight.  So is the one to each place on it, so a search that tries
long pieces first and turns back where no arc of weight 0 goes on visits no place twice.

No piece goes on after a space, so the parts between spaces are composed on their
own, and the paths of recent ones are kept for the next texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import read_table

MARKER = "▁"
#: Parts that each Python worker remembers, besides as many older ones, and the longest such part.
_KEPT_PARTS, _KEPT_LENGTH = 120_000, 48
#: Pairs of pieces that each worker remembers.
_KEPT_PAIRS = 500_000

#: Texts that a model of another kind encodes differently: repeated spaces, wide and composed letters, rare words.
_PROBES = ["  two  spaces ", "Ａ① ﬁ", "e\u0301 \u00e9", "unfathomable antidisestablishmentarianism", "line\nbreak\ttab"]


class PieceTransducer:
    """Encoder and decoder for a SentencePiece model of merged pairs without text rewriting."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(reader.get_piece_size())
        names = [reader.id_to_piece(k) for k in size]
        self._bytes = {int(names[k][3:5], 16): k for k in size if reader.is_byte(k)}
        special = {k for k in size if reader.is_control(k) or reader.is_unknown(k) or reader.is_unused(k)}
        plain = [k for k in size if k not in special and not reader.is_byte(k)]
        self._ids = {names[k]: k for k in plain}
        self._scores = {names[k]: reader.get_score(k) for k in plain}
        self._names, self._characters = names, {name for name in self._ids if len(name) == 1}
        self._arcs = ahocorasick.Automaton()
        for name, k in self._ids.items():
            self._arcs.add_word(name, k)
        #: The longest piece that each beginning of a piece starts with, and the longest shorter one for each piece.
        self._longest: dict[str, int] = {}
        self._shorter = [-1] * len(names)
        for name, k in self._ids.items():
            found = -1
            for end in range(1, len(name)):
                found = self._longest[name[:end]] = self._ids.get(name[:end], found)
            self._longest[name], self._shorter[k] = k, found
        self._halves: dict[str, tuple[str, str]] = {}
        self._lengths = [len(name) for name in names]
        self._output = [b""] * len(names)
        for k in plain:
            self._output[k] = names[k].replace(MARKER, " ").encode()
        for value, k in self._bytes.items():
            self._output[k] = bytes([value])
        self._neighbours: dict[int, bool] = {}
        self._paths: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        for text in _PROBES:
            if self.encode(text) != array("i", reader.encode(text)).tobytes():
                raise ValueError("this model rewrites texts or isn't built by merging pairs, which isn't supported")

    def _made_from(self, piece: str) -> tuple[str, str]:
        """The two pieces that the last merge within ``piece`` joins."""
        found = self._halves.get(piece)
        if found is None:
            parts = list(piece)
            while len(parts) > 2:
                pairs = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                k = pairs.index(max(pairs))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            found = self._halves[piece] = parts[0], parts[1]
        return found

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two pieces alone.

        Merges go from the highest score to the lowest, equal ones from left to right.  So the
        merges of both pieces are taken back from the last one on.  If what then stands at the border
        makes a piece that would have come before the merge just taken back, the border falls.
        """
        scores, a, b = self._scores, left, right
        # The merge taken back last, and whether it stood to the left of the border.
        last, was_left = -np.inf, False
        while True:
            joined = scores.get(a + b)
            if joined is not None and (joined > last or (joined == last and not was_left)):
                return False
            if len(a) == 1 and len(b) == 1:
                return True
            of_a, of_b = (scores[x] if len(x) > 1 else np.inf for x in (a, b))
            if of_a < of_b:
                last, was_left, a = of_a, True, self._made_from(a)[1]
            else:
                last, was_left, b = of_b, False, self._made_from(b)[0]

    def _spell(self, character: str) -> list[int]:
        return [self._bytes[b] for b in character.encode()]

    def _path(self, part: str) -> bytes:
        """Piece ids on the shortest path through one part, as 32-bit integers."""
        neighbours, size, lengths, characters = self._neighbours, len(self._names), self._lengths, self._characters
        # Pieces so far, -1 for a spelt character, and the places that no path of weight 0 leaves.
        path, left, at, closed = [], -1, 0, set()
        piece = None
        while at < len(part):
            if piece is None:
                if part[at] not in characters:
                    path.append(-1)
                    left, at = -1, at + 1
                    continue
                rest = part[at:]
                piece = self._longest[rest[: self._arcs.longest_prefix(rest)]]
            while piece >= 0:
                if at + lengths[piece] not in closed:
                    if left < 0:
                        break
                    pair = left * size + piece
                    free = neighbours.get(pair)
                    if free is None:
                        if len(neighbours) >= _KEPT_PAIRS:
                            neighbours.clear()
                        free = neighbours[pair] = self._may_follow(self._names[left], self._names[piece])
                    if free:
                        break
                piece = self._shorter[piece]
            if piece >= 0:
                path.append(piece)
                left, at, piece = piece, at + lengths[piece], None
            else:
                closed.add(at)
                at -= lengths[left]
                piece = self._shorter[path.pop()]
                left = path[-1] if path else -1
        if -1 in path:
            ids, at = [], 0
            for piece in path:
                ids.extend([piece] if piece >= 0 else self._spell(part[at]))
                at += lengths[piece] if piece >= 0 else 1
            path = ids
        return array("i", path).tobytes()

    def _new_path(self, part: str) -> bytes:
        """The path of a part that isn't among the recent ones, which it joins."""
        path = self._paths.get(part) or self._older.get(part) or self._path(part)
        if len(part) <= _KEPT_LENGTH:
            if len(self._paths) >= _KEPT_PARTS:
                # Parts in use come back from the older ones; the others go with the next change.
                self._older, self._paths = self._paths, {}
            self._paths[part] = path
        return path

    def encode(self, text: str) -> bytes:
        """Piece ids of a whole text, as 32-bit integers; an empty text has none."""
        if not text:
            return b""
        words = text.replace(MARKER, " ").split(" ")
        if "" in words:
            parts, waiting = [], MARKER
            for word in words:
                if word:
                    parts.append(waiting + word)
                    waiting = MARKER
                else:
                    waiting += MARKER
            if len(waiting) > 1:
                parts.append(waiting[:-1])
        else:
            parts = [MARKER + word for word in words]
        found = map(self._paths.get, parts)
        return b"".join([path or self._new_path(part) for part, path in zip(parts, found)])

    def decode(self, ids: list[int]) -> str:
        """Text of piece ids, without the space that encoding put before it."""
        text = b"".join(map(self._output.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def _worker_transducer(model: bytes) -> PieceTransducer:
    """The transducer of a Python worker, which keeps its paths from one task to the next."""
    return PieceTransducer(model)


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a model file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, pieces, n_pieces, exact`` for each row of ``docs(doc_id, text)``.

    ``pieces`` holds the ids of the whole text.  ``exact`` says whether decoding
    them gives back the text; it is false only for texts that contain the marker
    character itself.  Null and empty texts have no pieces.  Other columns are
    ignored.  The model file (under a megabyte) is read once and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _worker_transducer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                coded = [np.frombuffer(transducer.encode(t), dtype=np.int32) for t in texts]
                sizes = np.array([len(c) for c in coded], dtype=np.int64)
                exact = [transducer.decode(c.tolist()) == t for c, t in zip(coded, texts)]
                pieces = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(np.concatenate(coded))
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pieces, pa.array(sizes), pa.array(exact)], names=["doc_id", "pieces", "n_pieces", "exact"]
                )

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return rows.mapInArrow(run, "doc_id bigint, pieces array<int>, n_pieces bigint, exact boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every text in ``documents``."""
    return encode_documents(read_table(spark, tables_dir, "documents"), model_path())
