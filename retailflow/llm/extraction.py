"""Extract the main text of web pages with a linear-chain conditional random field."""

from __future__ import annotations

import re
import zlib
from functools import cache
from html.parser import HTMLParser
from importlib import resources
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from retailflow.llm.working import table

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = frozenset("script style noscript template head title iframe object svg textarea button select".split())
# What can stand in a head; anything else ends a head that has no end tag.
_HEAD_TAGS = frozenset("base link meta title style script noscript template".split())
# An element of the key is closed when one of its values starts.
_CLOSED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements out of which an unclosed p or li does not reach.
_SCOPES = frozenset("table td th ul ol dl article section div main aside nav header footer form body html".split())

LABEL_ATTRIBUTE = "data-main"
_FEATURE_SPACE = 1 << 14
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text between two block boundaries, what stands around it, and its label if the page has labels."""

    text: str
    path: tuple[str, ...]
    names: frozenset[str]
    link_share: float
    main: bool


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], bool]] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0
        self.place: tuple = ((), frozenset(), False)

    def handle_starttag(self, tag, attrs):
        if tag not in _HEAD_TAGS:
            self._close_head(anywhere=tag == "body")
        self._close_implied(tag)
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            values = dict(attrs)
            names = " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()
            self.open.append((tag, frozenset(_WORD.findall(names)), LABEL_ATTRIBUTE in values))

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                # What was left open inside ends here as well.
                del self.open[i:]
                return

    def _close_head(self, anywhere=False):
        """End the head if it is the innermost open element, or with all that is open inside it."""
        for i in range(0 if anywhere else max(0, len(self.open) - 1), len(self.open)):
            if self.open[i][0] == "head":
                del self.open[i:]
                return

    def _close_implied(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if tag in _CLOSED_BY.get(self.open[i][0], ()):
                del self.open[i:]
                return
            if self.open[i][0] in _SCOPES:
                return

    def handle_data(self, data):
        if data.strip():
            self._close_head()
        if any(t in HIDDEN_TAGS for t, _, _ in self.open):
            return
        if not self.text:
            blocks = [o for o in self.open if o[0] in BLOCK_TAGS]
            self.place = (tuple(o[0] for o in blocks), frozenset().union(*(o[1] for o in self.open)),
                          any(o[2] for o in self.open))
        self.text.append(data)
        if any(t == "a" for t, _, _ in self.open):
            self.linked += len(data)

    def end_block(self):
        raw = "".join(self.text)
        text = " ".join(raw.split())
        if text:
            self.blocks.append(Block(text, *self.place[:2], self.linked / len(raw), self.place[2]))
        self.text, self.linked = [], 0


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _features(block: Block, index: int, count: int) -> list[str]:
    words = block.text.split()
    found = ["bias", f"length {min(len(words), 63).bit_length()}", f"links {round(4 * block.link_share)}",
             f"tag {block.path[-1] if block.path else ''}", f"ends {block.text[-1] in '.!?:;'}",
             f"sign {block.text[0] in '©®™'} {'©' in block.text}", f"first {index == 0}", f"last {index == count - 1}"]
    return found + [f"in {t}" for t in set(block.path)] + [f"name {n}" for n in block.names]


class Chain(NamedTuple):
    """Weights of hashed features by label, and of label pairs; label 1 is main text."""

    states: np.ndarray
    moves: np.ndarray


def _rows(blocks: list[Block]) -> list[np.ndarray]:
    return [np.unique([zlib.crc32(f.encode()) % _FEATURE_SPACE for f in _features(b, i, len(blocks))])
            for i, b in enumerate(blocks)]


def _scores(rows: list[np.ndarray], chain: Chain) -> np.ndarray:
    return np.array([chain.states[r].sum(axis=0) for r in rows])


def train_chain(pages: list[str], passes: int = 150, rate: float = 0.2, shrink: float = 0.002) -> Chain:
    """Fit the field to labelled pages by gradient ascent on the conditional likelihood.

    Elements with the attribute data-main hold the main text.
    """
    chain = Chain(np.zeros((_FEATURE_SPACE, 2)), np.zeros((2, 2)))
    samples = [(_rows(b), [int(x.main) for x in b]) for b in map(page_blocks, pages) if b]
    for _ in range(passes):
        for rows, labels in samples:
            single, pairs = _marginals(_scores(rows, chain), chain.moves)
            for row, label, chance in zip(rows, labels, single):
                chain.states[row] += rate * (np.eye(2)[label] - chance) - rate * shrink * chain.states[row]
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            chain.moves[:] += rate * (seen - pairs) / len(labels) - rate * shrink * chain.moves
    return chain


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each block's labels, and expected counts of label pairs (forward-backward)."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0]
    for i in range(1, n):
        ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + moves))
    for i in range(n - 2, -1, -1):
        behind[i] = np.logaddexp(*(moves + scores[i + 1] + behind[i + 1]).T)
    total = np.logaddexp(*ahead[-1])
    pairs = np.zeros((2, 2))
    for i in range(1, n):
        pairs += np.exp(ahead[i - 1][:, None] + moves + scores[i] + behind[i] - total)
    return np.exp(ahead + behind - total), pairs


def _best_labels(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest sequence of labels (Viterbi)."""
    best, came = scores[0], []
    for row in scores[1:]:
        ways = best[:, None] + moves
        came.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + row
    labels = [int(best.argmax())]
    for step in reversed(came):
        labels.append(int(step[labels[-1]]))
    return np.array(labels[::-1], bool)


def main_text(html: str | None, chain: Chain) -> str:
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    labels = _best_labels(_scores(_rows(blocks), chain), chain.moves)
    return "\n".join(b.text for b, main in zip(blocks, labels) if main)


@cache
def sample_pages() -> tuple[str, ...]:
    """The labelled pages that come with the library, separated by lines of equals signs."""
    text = resources.files("retailflow.llm").joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return tuple(p for p in re.split(r"(?m)^=+\n", text) if p.strip())


def extract_main_text(pages: DataFrame, labelled: tuple[str, ...] | None = None) -> DataFrame:
    """The pages with a column `text`: the article without menus, adverts, forms, comments and the like.

    The page is cut into leaf blocks at block-level tags.  The field labels each block from its
    ancestors' tags and names and from its text, together with its neighbours' labels.
    White space inside a block becomes one blank and blocks are joined by line breaks.
    Null or empty html, and pages without main text, give an empty text.  Other columns
    stay; an existing column named text is replaced.

    `labelled` are pages to train on (see train_chain), by default the library's own.
    """
    chain = train_chain(list(labelled or sample_pages()))

    @F.pandas_udf("string")
    def extracted(html):
        return html.map(lambda h: main_text(h, chain))

    return pages.withColumn("text", extracted(F.coalesce("html", F.lit(""))))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in the `pages` table."""
    pages = extract_main_text(table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
