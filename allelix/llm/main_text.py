"""The main text of web pages: a bidirectional LSTM labels every block in the light of the whole page.

No labelled pages are needed. The labeller is trained on layouts drawn here from the usual building
blocks of pages, filled with words of the pages at hand, so it is known which blocks are the article.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from allelix.llm.html import blocks
from allelix.llm.text import gathered, records

PATH, WORDS, OTHER, HIDDEN = 256, 32, 6, 24
#: Containers of an article, and of everything around it; a class follows after a dot.
ARTICLE = """article|main|main article|div .content|div .post|div .entry|div .article .body|section .story|div .main|div .text
article div|article section|main div .content|div .page article""".replace("\n", "|").split("|")
AROUND = """nav|header|footer|aside|form|div .ad|div .ads|div .banner|div .sidebar|div .menu|div .nav|div .navigation|div .header
div .footer|div .cookie|div .notice|div .notice .consent|div .comments|section .comments|ul .comments|div .comment|div .related|div .share
div .newsletter|div .promo|div .sponsored|div .advert|div .breadcrumb|div .social|div .popup|div .login form|aside .sidebar
div .widget|header nav|footer nav|div .subscribe form|div .reply|div .toolbar|article aside|article div .ad|article div .comments
article footer|main aside|main nav|main section .comments|main form|article form|article nav|article div .share|main div .related""".replace("\n", "|").split("|")
SIGMOID = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(page: list[tuple[str, tuple[str, ...], float]]) -> np.ndarray:
    """A vector for each block: hashed tag path, hashed words of its whole text, and its size, links, signs and place."""
    out = np.zeros((len(page), PATH + WORDS + OTHER), np.float32)
    for k, (text, path, links) in enumerate(page):
        for x in set(path):
            out[k, zlib.crc32(x.encode()) % PATH] = 1
        words = text.lower().split()
        for x, n in Counter(words).items():
            out[k, PATH + zlib.crc32(x.encode()) % WORDS] += n / len(words)
        out[k, -OTHER:] = (math.log1p(len(text)) / 4, links, k / len(page), text[-1] in ".!?", "©" in text or "·" in text, 1 / len(page))
    return out


class Lstm:
    """One direction; a batch has the shape (steps, pages, values), shorter pages filled up at the end."""

    def __init__(self, size: int, seed: int):
        self.w = np.random.default_rng(seed).normal(0, (size + HIDDEN) ** -0.5, (size + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32)
        self.w[-1, HIDDEN:2 * HIDDEN] = 1

    def forward(self, x: np.ndarray) -> np.ndarray:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        self.kept, out, ones = [], np.empty((*x.shape[:2], HIDDEN), np.float32), np.ones((x.shape[1], 1), np.float32)
        for t, step in enumerate(x):
            given = np.hstack([step, h, ones])
            z = given @ self.w
            i, f, o = (SIGMOID(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g, before = np.tanh(z[:, 3 * HIDDEN:]), c
            c = f * c + i * g
            h = out[t] = o * np.tanh(c)
            self.kept.append((given, i, f, o, g, before, c))
        return out

    def backward(self, slope: np.ndarray) -> np.ndarray:
        """Gradient of the weights, given that of the outputs."""
        total, dh, dc = np.zeros_like(self.w), 0, 0
        for t in range(len(slope) - 1, -1, -1):
            given, i, f, o, g, before, c = self.kept[t]
            dh, squashed = slope[t] + dh, np.tanh(c)
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)])
            total += given.T @ dz
            dh, dc = (dz @ self.w.T)[:, -HIDDEN - 1:-1], dc * f
        return total


class Labeller:
    """Reads a page from both ends and gives each block the probability of being main text."""

    def __init__(self):
        self.ahead, self.back = Lstm(PATH + WORDS + OTHER, 1), Lstm(PATH + WORDS + OTHER, 2)
        self.out = np.zeros((2 * HIDDEN + 1, 1), np.float32)

    def batch(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(probabilities, inputs of the last layer, order that turns every page around)."""
        sizes, steps = np.array([len(p) for p in pages]), max(map(len, pages))
        x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
        for k, p in enumerate(pages):
            x[:len(p), k] = p
        t = np.arange(steps)[:, None]
        turned = np.where(t < sizes, sizes - 1 - t, t)[:, :, None]
        states = np.concatenate([self.ahead.forward(x), np.take_along_axis(self.back.forward(np.take_along_axis(x, turned, 0)), turned, 0),
                                 np.ones((steps, len(pages), 1), np.float32)], axis=2)
        return SIGMOID(states @ self.out)[:, :, 0], states, turned

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 15, rate: float = 0.01, size: int = 32) -> None:
        parts = [self.ahead.w, self.back.w, self.out]
        mean, square, step, order = [0 * w for w in parts], [0 * w for w in parts], 0, np.random.default_rng(3)
        for _ in range(rounds):
            shuffled = order.permutation(len(pages))
            for at in range(0, len(pages), size):
                chosen = shuffled[at:at + size]
                p, states, turned = self.batch([pages[k] for k in chosen])
                slope = np.zeros_like(p)
                for column, k in enumerate(chosen):
                    slope[:len(labels[k]), column] = p[:len(labels[k]), column] - labels[k]
                slope = slope[:, :, None] / len(chosen)
                inner = slope @ self.out.T
                slopes = [self.ahead.backward(inner[:, :, :HIDDEN]),
                          self.back.backward(np.take_along_axis(inner[:, :, HIDDEN:-1], turned, 0)),
                          np.einsum("tpi,tpo->io", states, slope)]
                step += 1
                for w, g, m, s in zip(parts, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Which blocks of each page are main text; pages of like length go through together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            most = max(1, 20_000 // len(pages[order[-1]]))
            chosen, order = order[-most:], order[:-most]
            p = self.batch([pages[k] for k in chosen])[0]
            for column, k in enumerate(chosen):
                out[k] = p[:len(pages[k]), column] >= 0.5
        return out


def layout(draw: random.Random, words: list[str]) -> tuple[list[tuple[str, tuple[str, ...], float]], np.ndarray]:
    """The blocks of an invented page, and which of them are its article."""

    def text(least: int, most: int) -> str:
        said = " ".join(draw.choice(words) for _ in range(draw.randint(least, most)))
        return said + draw.choice(["", ".", "."])

    def around() -> list[tuple[str, tuple[str, ...], float]]:
        top = ("html", "body", *draw.choice(AROUND).split())
        kind = draw.random()
        if kind < 0.4:
            return [(text(1, 3), (*top, "ul", "li", "a"), 1.0) for _ in range(draw.randint(2, 8))]
        if kind < 0.5:
            return [("© " + text(2, 12), top, 0.0)]
        return [(text(1, 40), (*top, *draw.choice(["", "p", "div", "span", "a", "button"]).split()), 0.0) for _ in range(draw.randint(1, 4))]

    def article() -> list[tuple[str, tuple[str, ...], float]]:
        top = ("html", "body", *draw.choice(ARTICLE).split())
        found = [(text(1, 12), (*top, draw.choice(["h1", "h2"])), 0.0)] * (draw.random() < 0.8)
        for _ in range(draw.choice([1, 1, 2, 4, 8, 20])):
            inner = draw.choice(["p", "p", "p", "p", "b", "b p", "", "ul li", "blockquote", "h2", "table tr td", "pre"])
            found.append((text(1, draw.choice([3, 20, 150])), (*top, *inner.split()), draw.choice([0, 0, 0, 0.2])))
        return found

    main, page, labels = article(), [], []
    for _ in range(draw.randint(0, 4)):
        page += around()
    labels += [0] * len(page)
    cut = draw.randint(0, len(main)) if draw.random() < 0.25 else len(main)
    middle = around() if cut < len(main) else []
    page += main[:cut] + middle + main[cut:]
    labels += [1] * cut + [0] * len(middle) + [1] * (len(main) - cut)
    for _ in range(draw.randint(0, 4)):
        page += around()
    return page, np.array(labels + [0] * (len(page) - len(labels)), np.float32)


def train_labeller(pages: DataFrame, sample: int = 200, layouts: int = 1500) -> Labeller:
    """Train on ``layouts`` invented pages with words of at most ``sample`` pages, chosen by the hash of their id."""
    hashes = F.struct(F.xxhash64("page_id").alias("id"), F.xxhash64("html").alias("html"))
    keyed = pages.filter("html is not null").select(hashes.alias("key"), "html")
    # only hashes are ordered; the pages themselves are fetched once it is known which
    chosen = [(row.key.id, row.key.html) for row in keyed.select("key").distinct().orderBy("key").limit(sample).collect()]
    wanted = F.array(*[F.struct(F.lit(a).cast("long").alias("id"), F.lit(b).cast("long").alias("html")) for a, b in chosen])
    fetched = keyed.filter(F.array_contains(wanted, F.col("key"))).dropDuplicates(["key"]).collect() if chosen else []
    words = sorted({w for row in fetched for text, _, _ in blocks(row.html) for w in text.split()}) or ["text"]
    draw, labeller = random.Random(5), Labeller()
    made = [layout(draw, words) for _ in range(layouts)]
    labeller.train([features(page) for page, _ in made], [labels for _, labels in made])
    labeller.ahead.kept = labeller.back.kept = None
    return labeller


def extract_main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """page_id, url and text: the blocks of each whole page that belong to its article, in page order.

    Blocks are joined by one space. A null or empty page, and one without an article, has an empty
    text. Repeated rows are read like any other; further columns are ignored.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extracted(batches):
        def rows():
            held, size = [], 0

            def labelled():
                chosen = labeller.label([features(page) for _, _, page in held])
                for (page_id, url, page), keep in zip(held, chosen):
                    text = " ".join(page[k][0] for k in np.flatnonzero(keep))
                    yield len(text), (page_id, url, text)

            for page_id, url, html in records(batches, "page_id", "url", "html"):
                held.append((page_id, url, blocks(html or "")))
                size += len(html or "")
                if len(held) >= 256 or size > 4 << 20:
                    yield from labelled()
                    held, size = [], 0
            yield from labelled()

        yield from gathered(rows(), schema)

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string")
