"""Main text of web pages, by a linear-chain conditional random field over text blocks.

A page is parsed into its leaf blocks: runs of text between block elements.  Each
block has features of its ancestors (tags and the words of their classes and ids)
and of its text (length, share of links, final punctuation).  The field (Lafferty,
McCallum and Pereira, ICML 2001) scores labels per block and per pair of
neighbours.  It is trained on labelled pages by gradient steps on the log
likelihood, and the Viterbi path marks the blocks of the article.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.page_layouts import labelled_pages
from tidewater.session import read_table

#: Elements that begin a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead tr ul".split()
)
#: Elements without content, elements that can stand in a head, and elements whose content is never text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
HIDDEN = frozenset("head iframe noscript script style svg template title".split())
#: An element that begins closes these, up to the list or table around it.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
          "th": {"td", "th", "p"}, "option": {"option"}}
_NAME = re.compile(r"[A-Za-z]+")


@dataclass
class Block:
    """Text of a leaf block, how much of it lies in links, and the features of its ancestors."""

    text: str
    linked: int
    around: frozenset[str]


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self._open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self._parts: list[str] = []
        self._linked = self._links = self._hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.found.append(Block(text, self._linked, self._open[-1][1]))
        self._parts, self._linked = [], 0

    def _close(self, k: int) -> None:
        for tag, _ in self._open[k:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
        del self._open[k:]

    def _end_head(self) -> None:
        """End an open head at the first thing that can't stand in it, as its end tag may be left out."""
        if self._hidden == 1 and self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag == "body" and self._hidden:  # an unclosed head ends here
            self._close(1)
        elif tag not in HEAD:
            self._end_head()
        if tag in BLOCKS:
            self.end_block()
            for k in range(len(self._open) - 1, 0, -1):
                name = self._open[k][0]
                if name in CLOSES.get(tag, {"p"}):
                    self._close(k)
                elif name in BLOCKS:
                    break
        if tag in VOID:
            return
        around = self._open[-1][1]
        if tag in BLOCKS:
            names = {n.lower() for key, value in attrs if key in ("class", "id", "role") and value for n in _NAME.findall(value)}
            around = around | {f"<{tag}>"} | names
        self._open.append((tag, around))
        self._hidden += tag in HIDDEN
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                self._close(k)
                break

    def handle_data(self, data: str) -> None:
        if self._hidden and data.strip():
            self._end_head()
        if not self._hidden:
            self._parts.append(data)
            self._linked += len(data) * (self._links > 0)


def page_blocks(html: str) -> list[Block]:
    """Blocks of text in page order; white space in a block is one space."""
    parser = _Blocks()
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"</?[A-Za-z!]", html[last:]):  # a tag that never ends
        html = html[:last]
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def _features(block: Block) -> list[str]:
    size = len(block.text)
    own = [f"size {min(size.bit_length(), 10)}", f"links {round(2 * min(block.linked / size, 1))}"]
    if block.text[-1] in ".!?…:;\"'”»。":
        own.append("ends a sentence")
    if block.text[0] == "©":
        own.append("copyright")
    return [*own, *block.around]


@dataclass(frozen=True)
class ChainModel:
    """Weights of the label "article" per feature, the chain's start, and its pairs of labels."""

    weights: dict[str, float]
    start: float
    pairs: np.ndarray

    def article_blocks(self, blocks: list[Block]) -> list[int]:
        """Places of the blocks on the best path that are labelled as article."""
        (stay0, to1), (to0, stay1) = self.pairs.tolist()
        get = self.weights.get
        no, yes, back = 0.0, self.start, []
        for k, block in enumerate(blocks):
            score = sum([get(f, 0.0) for f in _features(block)])
            if k:
                back.append((yes + to0 > no + stay0, yes + stay1 >= no + to1))
                no, yes = max(no + stay0, yes + to0), max(no + to1, yes + stay1)
            yes += score
        label, kept = yes > no, []
        for k in range(len(blocks) - 1, -1, -1):
            if label:
                kept.append(k)
            if k:
                label = back[k - 1][label]
        return kept[::-1]


def _chances(scores: np.ndarray, start: float, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each block's label 1, and expected number of each pair of labels."""
    n = len(scores)
    own = np.stack([np.zeros(n), scores], axis=1)
    own[0, 1] += start
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = own[0]
    for k in range(1, n):
        ahead[k] = np.logaddexp(*(ahead[k - 1][:, None] + pairs)) + own[k]
    for k in range(n - 2, -1, -1):
        behind[k] = np.logaddexp(*(pairs + own[k + 1] + behind[k + 1]).T)
    total = np.logaddexp(*ahead[-1])
    both = np.zeros((2, 2))
    for k in range(1, n):
        both += np.exp(ahead[k - 1][:, None] + pairs + own[k] + behind[k] - total)
    return np.exp(ahead[:, 1] + behind[:, 1] - total), both


def train_chain(pages: list[tuple[str, list[int]]], epochs: int = 6, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Fit the field to ``(html, labels)`` pages by stochastic gradient ascent on the log likelihood."""
    ready = []
    for html, labels in pages:
        blocks = page_blocks(html)
        if len(blocks) != len(labels):
            raise ValueError(f"a page has {len(blocks)} blocks and {len(labels)} labels")
        if blocks:
            ready.append(([_features(b) for b in blocks], np.array(labels)))
    weights: dict[str, float] = {}
    start, pairs, rng = 0.0, np.zeros((2, 2)), random.Random(1)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for features, labels in rng.sample(ready, len(ready)):
            scores = np.array([sum(weights.get(f, 0.0) for f in own) for own in features])
            chance, both = _chances(scores, start, pairs)
            np.subtract.at(both, (labels[:-1], labels[1:]), 1)
            pairs = pairs - step * both
            start += step * (labels[0] - chance[0])
            for own, miss in zip(features, (labels - chance).tolist()):
                for f in own:
                    weights[f] = (1 - step * decay) * weights.get(f, 0.0) + step * miss
    return ChainModel({f: float(w) for f, w in weights.items()}, float(start), pairs)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    ``text`` joins the article's blocks by an empty line.  It is empty for null
    and empty pages and for pages without an article.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(2):
                blocks = page_blocks(html.as_py() or "")
                texts.append("\n\n".join(blocks[k].text for k in model.article_blocks(blocks)))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.selectExpr("cast(page_id as bigint) page_id", "cast(url as string) url", "cast(html as string) html")
    return rows.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def article_model() -> ChainModel:
    """The field trained on made-up layouts of many kinds."""
    return train_chain(labelled_pages(1200))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page in ``pages``."""
    return extract_main_text(read_table(spark, tables_dir, "pages"), article_model())
