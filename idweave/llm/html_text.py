"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks, each with the path of tags above it.  A
bidirectional LSTM in numpy reads a vector of the path, hashed word vectors and a few
figures for each block, and labels it main text or not with the whole page in view.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.arrow_text import bounded_sample, map_text
from idweave.llm.word_hashes import BETWEEN_SPACES, Words

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<svg(?:\s[^>]*)?/>|<(script|style|noscript|template|svg|title)(?![\w:-]).*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>|([^<]+|<)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stay inside a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that can stand in a head, besides those that are skipped whole.  Any other, or text, ends a head left open.
_IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta"}
#: Elements that end when another of their kind begins.
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Names that pages give to what surrounds an article, and to the article.
AROUND = {"nav", "menu", "navbar", "breadcrumb", "header", "masthead", "footer", "aside", "sidebar", "ad", "ads", "advert", "advertisement",
          "sponsored", "banner", "cookie", "consent", "notice", "popup", "newsletter", "subscribe", "form", "search", "login", "comment",
          "comments", "reply", "respond", "share", "social", "related", "recommended", "promo", "widget", "copyright", "button", "select"}
MAIN = {"article", "main", "content", "post", "entry", "story", "post-content", "entry-content", "article-body"}
WIDTH, STATE = 32, 16
#: Blocks of a training batch.  A longer page is a batch of its own.
BATCH_BLOCKS = 3200


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float


def page_blocks(page: str | None) -> list[Block]:
    """Leaf blocks with text, in page order: white space made one space, character references decoded."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    in_head = False

    def finish() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append(Block(tuple(n for tag, names in stack if tag not in INLINE for n in (tag, *names)), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for match in _TOKEN.finditer(page or ""):
        _, closing, tag, rest, text = match.groups()
        if in_head:
            in_head = not (text and text.strip() or tag and not closing and tag.lower() not in _IN_HEAD)
            if in_head:
                in_head = not (closing and tag.lower() in ("head", "body", "html"))
                continue
        if text:
            parts.append(text)
            if any(t == "a" for t, _ in stack[-3:]):
                linked += len(text)
        elif tag:
            tag = tag.lower()
            if tag == "head":
                in_head = not closing
                continue
            if tag == "br":
                parts.append(" ")
            if tag not in INLINE:
                finish()
            if closing:
                if any(t == tag for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag not in _VOID and not rest.endswith("/"):
                if tag in _CLOSED_BY_NEXT:
                    inner = len(stack)
                    while inner and (stack[inner - 1][0] in INLINE or stack[inner - 1][0] == tag):
                        inner -= 1
                        if stack[inner][0] == tag:
                            del stack[inner:]
                            break
                names = tuple(n for m in _NAMES.findall(rest) for n in "".join(m).lower().split()) if "=" in rest else ()
                stack.append((tag, names))
    finish()
    return blocks


@lru_cache(100_000)
def _token_vector(token: str) -> np.ndarray:
    """A fixed random direction for each name."""
    return np.random.default_rng(zlib.crc32(token.encode())).choice([-1.0, 1.0], WIDTH)


def word_means(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean direction of all words of each text, and their number; every text has a word.  The bits of a word's hash are its direction."""
    data = [t.lower().encode() for t in texts]
    found = Words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), BETWEEN_SPACES)
    bits = np.unpackbits(found.hashes.view(np.uint8).reshape(-1, 8)[:, :WIDTH // 8], axis=1)
    counts = np.diff(found.bounds)
    return 2 * np.add.reduceat(bits, found.bounds[:-1], axis=0, dtype=np.int64) / counts[:, None] - 1, counts


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: its path (names near the block and names with a meaning weigh as much as others), words, and figures."""
    out = np.zeros((len(blocks), 2 * WIDTH + 6))
    if not blocks:
        return out
    means, counts = word_means([b.text for b in blocks])
    out[:, WIDTH:2 * WIDTH] = means / 4
    for row, block, size in zip(out, blocks, np.log1p(counts) / 3):
        for name in set(block.path) - {"html", "body", "div"}:
            row[:WIDTH] += _token_vector(name)
        row[2 * WIDTH:] = (size, block.linked, block.text[-1] in ".!?…", "©" in block.text or "|" in block.text, len(block.path) / 10, 1)
    return out


@dataclass
class BlockLabeller:
    """Weights of both directions' LSTMs and of the output layer."""

    forward: np.ndarray
    backward: np.ndarray
    output: np.ndarray

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance of main text for each block; pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        for first in range(0, len(order), 64):
            own = order[first:first + 64]
            x, inside = padded([pages[i] for i in own])
            hidden = np.concatenate([lstm(x, inside, self.forward)[0], lstm(x[::-1], inside[::-1], self.backward)[0][::-1]], 2)
            scores = 1 / (1 + np.exp(-(hidden @ self.output[:-1] + self.output[-1])))
            for k, i in enumerate(own):
                out[i] = scores[:len(pages[i]), k]
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(time, page, feature)``, and which places hold a block."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]))
    inside = np.zeros(x.shape[:2] + (1,))
    for k, page in enumerate(pages):
        x[:len(page), k], inside[:len(page), k] = page, 1
    return x, inside


def lstm(x: np.ndarray, inside: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states, and what the backward pass needs.  Padding keeps the state at zero."""
    h = c = np.zeros((x.shape[1], STATE))
    given = x @ weights[:x.shape[2]] + weights[-1]
    states, kept = [], []
    for t in range(len(x)):
        gates = given[t] + h @ weights[x.shape[2]:-1]
        i, f, o = np.split(1 / (1 + np.exp(-gates[:, :3 * STATE])), 3, 1)
        g = np.tanh(gates[:, 3 * STATE:])
        new = (f * c + i * g) * inside[t]
        kept.append((h, c, i, f, o, g, np.tanh(new)))
        h, c = o * kept[-1][-1] * inside[t], new
        states.append(h)
    return np.array(states), kept


def lstm_slope(x: np.ndarray, inside: np.ndarray, weights: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
    """Slope of the loss by the weights, from its slope by the hidden states."""
    out = np.zeros_like(weights)
    dh = dc = np.zeros((x.shape[1], STATE))
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, squashed = kept[t]
        dh = (slope[t] + dh) * inside[t]
        dc = (dc + dh * o * (1 - squashed ** 2)) * inside[t]
        gates = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)])
        out += np.vstack([x[t].T @ gates, h.T @ gates, gates.sum(0)])
        dh, dc = gates @ weights[x.shape[2]:-1].T, dc * f
    return out


def weak_label(block: Block) -> int | None:
    """1 or 0 where the innermost telling name of the path says so."""
    for name in reversed(block.path):
        if name in AROUND:
            return 0
        if name in MAIN:
            return 1
    return None


def varied(blocks: list[Block], random: np.random.Generator) -> list[Block]:
    """The same page as another site might build it: other names for its parts, and more parts around the article."""
    around, main = sorted(AROUND), sorted(MAIN)
    swap = {n: str(random.choice(around if n in AROUND else main)) for b in blocks for n in b.path if n in AROUND or n in MAIN}
    page = [Block(tuple(swap.get(n, n) for n in b.path), b.text, b.linked) for b in blocks]
    for _ in range(random.integers(0, 4)):
        name, at = str(random.choice(around)), int(random.choice([0, len(page), random.integers(0, len(page) + 1)]))
        inside = page[at - 1].path[:-1] if 0 < at < len(page) else ("html", "body")
        texts = [page[int(random.integers(len(page)))].text for _ in range(random.integers(1, 4))]
        page[at:at] = [Block((*inside, "div", name, "p"), t, 0.0) for t in texts]
    return page


def train_labeller(pages: DataFrame, page: str = "html", max_rows: int = 300, epochs: int = 12) -> BlockLabeller:
    """Learn from about ``max_rows`` pages, the documented bound of the sample, each also in varied forms.

    Labels come from telling names such as ``article`` or ``sidebar``; blocks without one
    teach nothing, but are read.  With no page to learn from, the names alone are learned
    from one made-up page.
    """
    rows = bounded_sample(pages.select(F.col(page).alias("page")).dropna(), max_rows).collect()
    known = [b for b in (page_blocks(r.page) for r in sorted(rows)) if b]
    known = known or [page_blocks("<nav>Home</nav><article><h1>Title</h1><p>A first sentence.</p><p>A second one.</p></article><footer>End</footer>")] * 30
    random = np.random.default_rng(11)
    size = 2 * WIDTH + 6 + STATE + 1
    weights = [random.normal(0, 0.1, (size, 4 * STATE)), random.normal(0, 0.1, (size, 4 * STATE)), random.normal(0, 0.1, 2 * STATE + 1)]
    mean, square, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(epochs):
        shown = [varied(p, random) if random.random() < 0.8 else p for p in known]
        shown.sort(key=len)
        batches: list[list[list[Block]]] = []
        for blocks in shown:
            # Long pages run in smaller batches, so that memory stays flat.
            if not batches or len(batches[-1]) == 16 or (len(batches[-1]) + 1) * len(blocks) > BATCH_BLOCKS:
                batches.append([])
            batches[-1].append(blocks)
        for k in random.permutation(len(batches)):
            batch = batches[k]
            x, inside = padded([block_vectors(b) for b in batch])
            labels = np.full(x.shape[:2], np.nan)
            for k, blocks in enumerate(batch):
                labels[:len(blocks), k] = [np.nan if (y := weak_label(b)) is None else y for b in blocks]
            (ahead, kept), (back, kept_back) = lstm(x, inside, weights[0]), lstm(x[::-1], inside[::-1], weights[1])
            hidden = np.concatenate([ahead, back[::-1]], 2)
            wrong = np.nan_to_num(1 / (1 + np.exp(-(hidden @ weights[2][:-1] + weights[2][-1]))) - labels) / max(1, np.isfinite(labels).sum())
            slope = wrong[..., None] * weights[2][:-1]
            slopes = [lstm_slope(x, inside, weights[0], kept, slope[..., :STATE]),
                      lstm_slope(x[::-1], inside[::-1], weights[1], kept_back, slope[::-1, :, STATE:]),
                      np.append((wrong[..., None] * hidden).sum((0, 1)), wrong.sum())]
            step += 1
            for k, s in enumerate(slopes):
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * s, 0.99 * square[k] + 0.01 * s ** 2
                weights[k] = weights[k] - 0.02 * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return BlockLabeller(*weights)


def main_text(pages: DataFrame, labeller: BlockLabeller, keep: list[str], page: str = "html") -> DataFrame:
    """``keep`` and ``text``: the blocks of main text, one per line; empty for a null page or one without any."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            blocks = [page_blocks(p) for p in block.column(page).to_pylist()]
            vectors = block_vectors([b for own in blocks for b in own])
            chances = shared.value.chances(np.split(vectors, np.cumsum([len(own) for own in blocks])[:-1]))
            return {"text": pa.array(["\n".join(b.text for b, c in zip(own, chance) if c > 0.5) for own, chance in zip(blocks, chances)], pa.string())}
        return columns

    return map_text(pages, keep, page, "text string", make)
