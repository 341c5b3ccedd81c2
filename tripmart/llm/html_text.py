"""The main text of web pages, by a recurrent labeller of their blocks.

A page is cut into blocks of text. Each block is described by hashed names on its path of
elements (tags, classes, ids), by its hashed words and by a few sizes. A bidirectional LSTM reads
the blocks of the whole page in order and tells for each whether it belongs to the article. The
network is small, written in numpy, and trained on pages laid out anew: real paragraphs put into
layouts of many styles, where the place of each block is known.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, a tag with its attributes, or what is left of a tag at the end of a page that was cut
#: off. Nothing that was read is given back, so reading a tag takes time in proportion to its length.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
    |<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)
      ((?:\s++(?:[^>"'=\s]++(?:\s*+=\s*+(?:"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>])|[^\s>]*+))?+|["'=])?+|/)*+)>
    |</?[a-zA-Z][^<>]*+\Z""",
    re.S | re.X,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "svg", "textarea", "select", "title", "iframe", "object", "canvas"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PATH_SLOTS, WORD_SLOTS, HIDDEN = 192, 32, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + 6
#: Pages labelled together.
PAGES_AT_ONCE = 256
#: A form that holds at least this share of a page's text wraps the page and is no form to fill in.
WRAPPING_FORM = 0.5


def blocks(page: str | None) -> list[tuple[str, str, float]]:
    """The blocks of a page in order: (path of element names, text, share of the text in links).

    Character references are decoded, white space within a block becomes one space.
    """
    page = page or ""
    stack: list[tuple[str, str]] = []
    found: list[tuple[str, str, float]] = []
    parts: list[str] = []
    links = in_link = 0

    def close_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((" ".join(names for _, names in stack), text, min(1.0, links / len(text))))
        parts.clear()
        links = 0

    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        parts.append(text)
        links += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not tag[1]
            elif name == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = 0
        if tag[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if stack and stack[-1][0] == name and name in ("p", "li", "td", "tr", "option", "dt", "dd"):
                stack.pop()  # these close themselves
            elif stack and stack[-1][0] == "p":
                stack.pop()
            values = " ".join(a or b or c for _, a, b, c in NAMES.findall(tag[3]))
            stack.append((name, f"{name} {' '.join('.' + w for w in re.findall('[a-z]+', re.sub('(?<=[a-z])(?=[A-Z])', ' ', values).lower()))}".strip()))
    close_block()
    return found


def in_forms(page_blocks: list[tuple[str, str, float]]) -> np.ndarray:
    """Which blocks stand in a form to fill in. Some sites put a whole page into one form; that one does not count."""
    inside = np.array(["form" in path.split() for path, _, _ in page_blocks], bool)
    sizes = np.array([len(text) for _, text, _ in page_blocks])
    return inside & (sizes[inside].sum() < WRAPPING_FORM * sizes.sum())


def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % slots


@lru_cache(10_000)
def _path_vector(path: str) -> np.ndarray:
    """Hashed names of a path; the last element's tag counts again in a slot of its own.

    Classes and ids count only if the training layouts use them. Others tell nothing, and would
    share slots with names that do.
    """
    out = np.zeros(PATH_SLOTS, np.float32)
    names = [n for n in path.split() if n[0] != "." or n in TELLING]
    for name in names:
        out[_slot(name, PATH_SLOTS)] = 1
    tags = [n for n in names if n[0] != "."]
    if tags:
        out[_slot(f"last {tags[-1]}", PATH_SLOTS)] = 1
    return out


def features(page_blocks: list[tuple[str, str, float]]) -> np.ndarray:
    """A row of inputs per block."""
    out = np.zeros((len(page_blocks), INPUTS), np.float32)
    for row, (path, text, links) in zip(out, page_blocks, strict=True):
        words = text.split()
        row[:PATH_SLOTS] = _path_vector(path)
        slots = np.bincount([_slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS)
        row[PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = slots / len(words)
        names = path.split()
        row[-6:-4] = any(n in AROUND_NAMES for n in names), any(n in INSIDE_NAMES for n in names)
        row[-4:] = np.log1p(len(words)) / 5, links, text[-1] in ".!?\"'", text.count(",") / len(words)
    return out


class Network(NamedTuple):
    """Weights of both reading directions (inputs, state and bias to the four gates) and of the output."""

    inputs: np.ndarray  # 2, INPUTS, 4 * HIDDEN
    state: np.ndarray  # 2, HIDDEN, 4 * HIDDEN
    bias: np.ndarray  # 2, 4 * HIDDEN
    output: np.ndarray  # 2 * HIDDEN + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages padded to one length, time first, and which places are blocks."""
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages), 1), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def _read(x: np.ndarray, mask: np.ndarray, net: Network, way: int) -> tuple[np.ndarray, list[tuple]]:
    """The hidden states of one direction, and what its steps computed."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    gates_in = x @ net.inputs[way] + net.bias[way]
    for t in range(len(x)) if way == 0 else reversed(range(len(x))):
        z = gates_in[t] + h @ net.state[way]
        i, f, o = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN :])
        before_h, before_c = h, c
        c = (f * c + i * g) * mask[t]  # padding resets the state
        h = o * np.tanh(c)
        out[t] = h
        steps.append((t, i, f, o, g, before_h, before_c, c))
    return out, steps


def predict(pages: list[np.ndarray], net: Network) -> list[np.ndarray]:
    """Per page, the probability of each block to belong to the article."""
    x, mask = _batch(pages)
    both = np.concatenate([_read(x, mask, net, 0)[0], _read(x, mask, net, 1)[0]], axis=2)
    p = _sigmoid(both @ net.output[:-1] + net.output[-1])
    return [p[: len(page), k] for k, page in enumerate(pages)]


def gradients(pages: list[np.ndarray], labels: list[np.ndarray], net: Network) -> Network:
    """The gradient of the mean cross entropy, by back-propagation through time."""
    x, mask = _batch(pages)
    y = np.zeros(x.shape[:2], np.float32)
    for k, own in enumerate(labels):
        y[: len(own), k] = own
    reads = [_read(x, mask, net, way) for way in (0, 1)]
    both = np.concatenate([reads[0][0], reads[1][0]], axis=2)
    error = (_sigmoid(both @ net.output[:-1] + net.output[-1]) - y) * mask[:, :, 0] / mask.sum()
    grads = Network(*[np.zeros_like(w) for w in net])
    grads.output[:-1] = np.einsum("tb,tbh->h", error, both)
    grads.output[-1] = error.sum()
    for way, (_, steps) in enumerate(reads):
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        weights = net.output[way * HIDDEN : (way + 1) * HIDDEN]
        dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        for t, i, f, o, g, before_h, before_c, c in reversed(steps):
            dh = dh + error[t][:, None] * weights
            squashed = np.tanh(c)
            dc = (dc + dh * o * (1 - squashed**2)) * mask[t]
            dz = np.concatenate([dc * g * i * (1 - i), dc * before_c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            dz_all[t] = dz
            grads.state[way] += before_h.T @ dz
            dh, dc = dz @ net.state[way].T, dc * f
        grads.inputs[way] = np.einsum("tbi,tbz->iz", x, dz_all, optimize=True)
        grads.bias[way] = dz_all.sum(axis=(0, 1))
    return grads


#: Containers of text that is not the article, in common styles; {} takes the content.
AROUND = """<nav>{}</nav> <div class="menu">{}</div> <ul class="navbar main-menu">{}</ul> <div id="navigation">{}</div> <div class="nav">{}</div> <div id="top-nav">{}</div> <div class="nav links">{}</div>
<header>{}</header> <div class="site-header">{}</div> <div id="header" class="top-bar">{}</div> <div class="breadcrumb">{}</div>
<aside>{}</aside> <div class="sidebar">{}</div> <div id="sidebar" class="widget">{}</div> <aside class="related">{}</aside>
<div class="ad">{}</div> <div class="advert">{}</div> <div class="ads banner">{}</div> <div class="advertisement">{}</div> <section class="promo sponsored">{}</section>
<div class="notice">{}</div> <div class="cookie-notice">{}</div> <div id="cookie-banner">{}</div> <div class="alert" role="alert">{}</div> <div class="cookie consent">{}</div> <div id="gdpr">{}</div> <div class="privacy consent">{}</div> <div class="disclaimer">{}</div>
<form>{}</form> <form class="newsletter">{}</form> <form id="search">{}</form> <div class="subscribe signup">{}</div>
<section class="comments">{}</section> <div id="comments">{}</div> <div class="comment">{}</div> <ol class="comment-list">{}</ol> <section id="reader-comments">{}</section> <div class="comments">{}</div> <div class="comment-body">{}</div> <div class="reactions">{}</div> <div class="responses replies">{}</div> <div id="discussion">{}</div> <section class="feedback">{}</section>
<div class="share social">{}</div> <div class="related-posts">{}</div>
<footer>{}</footer> <div class="footer">{}</div> <div id="footer" class="copyright">{}</div>"""
#: Containers of the article.
INSIDE = """<article>{}</article> <main>{}</main> <main><article>{}</article></main> <div class="content">{}</div> <div id="content">{}</div>
<article class="post">{}</article> <div class="article-body">{}</div> <div class="post-content entry">{}</div> <section class="story">{}</section> <div id="main">{}</div>"""




def _names(listed: str) -> set[str]:
    """The elements and, behind a dot, the words of classes and ids in ``listed``; lists and plain containers aside."""
    words = re.findall("[a-z]+", " ".join(a for _, a, _, _ in NAMES.findall(listed)))
    return set(re.findall("<([a-z]+)", listed)) - {"div", "section", "ul", "ol"} | {f".{w}" for w in words}


#: Names that tell what an element holds.
AROUND_NAMES, INSIDE_NAMES = _names(AROUND) - _names(INSIDE), _names(INSIDE) - _names(AROUND)
TELLING = _names(AROUND) | _names(INSIDE)
#: Share of the training pages without telling names, and the words that make a paragraph running text there.
UNNAMED_PAGES, RUNNING_TEXT = 0.25, 12


def _templates(listed: str) -> list[str]:
    """The single templates of a list, which spaces between elements divide."""
    return re.split(r"(?<=>)\s+(?=<)", listed)


def laid_out(paragraphs: list[str], others: list[str], rng: np.random.Generator) -> tuple[list[tuple], np.ndarray]:
    """Blocks of a page that has ``paragraphs`` as its article among text of ``others``; with labels.

    In a part of the pages no name tells what an element holds. There the article is running text,
    and around it stand links and short pieces, so that the network also learns to go by those.
    """
    unnamed = rng.random() < UNNAMED_PAGES
    if unnamed:
        paragraphs = [t for t in paragraphs if len(t.split()) >= RUNNING_TEXT] or [max(others[:200], key=len)]

    def piece(texts: list[str]) -> str:
        style = rng.integers(5)
        if style == 0:
            words = [w for t in texts for w in t.split()][:8]
            return "<ul>" + "".join(f'<li><a href="/x">{w}</a></li>' for w in words) + "</ul>"
        return "".join(f"<p>{t}</p>" if style < 3 else f"<div>{t}</div>" for t in texts) if style < 4 else " ".join(texts)

    def around() -> str:
        texts = [others[k] for k in rng.integers(len(others), size=rng.integers(1, 4))]
        longest = 8 if unnamed else 20
        texts = [t if rng.random() < 0.5 and not unnamed else " ".join(t.split()[: rng.integers(2, longest)]) for t in texts]
        template = "<div>{}</div>" if unnamed else str(rng.choice(_templates(AROUND)))
        return template.replace("{}", piece(["\x01" + t for t in texts]).replace(">", ">\x01"))

    body = []
    for k, text in enumerate(paragraphs):
        tag = "h1" if k == 0 and rng.random() < (0.5 if unnamed else 0.8) else rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "div", "td", "pre"])
        body.append(f"<{tag}>{text}</{tag}>")
        if rng.random() < 0.12:
            body.append(around())
    template = "<div>{}</div>" if unnamed else str(rng.choice(_templates(INSIDE)))
    article = template.replace("{}", "".join(body))
    page = "".join(around() for _ in range(rng.integers(0, 5))) + article + "".join(around() for _ in range(rng.integers(0, 5)))
    found = blocks(f"<body><div class='wrapper'>{page}</div></body>" if rng.random() < 0.3 else f"<body>{page}</body>")
    # The mark \x01 tells text around the article; it is taken off before the blocks are described.
    labels = np.array(["\x01" not in text for _, text, _ in found], np.float32)
    found = [(path, text.replace("\x01", "").strip() or "-", links) for path, text, links in found]
    return found, labels


def sample_blocks(pages: DataFrame, sample_pages: int = 300, blocks_a_page: int = 100) -> list[list[str]]:
    """The texts of blocks of up to ``sample_pages`` pages, those of smallest hashed id.

    Only ids are compared over the whole table; the chosen pages are then read whole and cut into
    blocks in tasks. Of a page with more than ``blocks_a_page`` blocks, evenly spaced ones are taken.
    """
    ids = pages.where("html is not null and page_id is not null").select("page_id")
    chosen = [r[0] for r in ids.orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages).collect()]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[t for _, t, _ in blocks(page)] for page in batch["html"]]
            places = [np.unique(np.linspace(0, len(own) - 1, min(len(own), blocks_a_page)).astype(int)) for own in found]
            yield pd.DataFrame({"page_id": batch["page_id"], "texts": [[own[k] for k in at] for own, at in zip(found, places, strict=True)]})

    sample = pages.where(F.col("page_id").isin(chosen) & F.col("html").isNotNull()).select("page_id", "html")
    rows = sample.mapInPandas(cut, "page_id long, texts array<string>").orderBy("page_id", "texts").limit(sample_pages).collect()
    return [r["texts"] for r in rows]


def train(pages: DataFrame, sample_pages: int = 300, rounds: int = 600, seed: int = 7) -> Network:
    """Train the labeller on layouts made from blocks of up to ``sample_pages`` pages (see ``sample_blocks``)."""
    texts = [[html.escape(t) for t in own] for own in sample_blocks(pages, sample_pages)]
    texts = [t for t in texts if t] or [["A page.", "It has a few words of text, and no more."]]
    everything = [t for own in texts for t in own]
    rng = np.random.default_rng(seed)
    examples = []
    for k in range(1200):
        own = texts[k % len(texts)]
        examples.append(laid_out([own[j] for j in rng.integers(len(own), size=rng.integers(1, 12))], everything, rng))
    inputs, labels = [features(b) for b, _ in examples], [y for _, y in examples]
    by_length = sorted(range(len(inputs)), key=lambda k: len(inputs[k]))
    scale = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    net = Network(scale(2, INPUTS, 4 * HIDDEN), scale(2, HIDDEN, 4 * HIDDEN), np.zeros((2, 4 * HIDDEN), np.float32), scale(2 * HIDDEN + 1))
    mean, square = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    for step in range(1, rounds + 1):
        first = rng.integers(len(inputs) - 31)
        chosen = by_length[first : first + 32]  # pages of like length, so little is padding
        grads = gradients([inputs[k] for k in chosen], [labels[k] for k in chosen], net)
        for w, g, m, s in zip(net, grads, mean, square, strict=True):  # the Adam rule
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= 0.012 * (1 - 0.9 * step / rounds) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def main_text(pages: DataFrame, net: Network) -> DataFrame:
    """The article text of each page, as (page_id, url, text).

    ``pages`` needs ``page_id``, ``url`` and ``html`` (null: empty); other columns are ignored.
    The article's blocks are joined by newlines in page order; a page without any has an empty
    text. Whole pages are read. Text in forms is left out, whatever the network says of it.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tuple(net))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Network(*shared.value)
        for batch in batches:
            for low in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.iloc[low : low + PAGES_AT_ONCE]
                cut = [blocks(h) for h in part["html"]]
                texts = [""] * len(cut)
                # Pages of like length are labelled together, so little is padding.
                order = sorted((k for k in range(len(cut)) if cut[k]), key=lambda k: len(cut[k]))
                for start in range(0, len(order), 32):
                    group = order[start : start + 32]
                    for k, p in zip(group, predict([features(cut[k]) for k in group], own), strict=True):
                        texts[k] = "\n".join(text for (_, text, _), q, form in zip(cut[k], p, in_forms(cut[k]), strict=True) if q >= 0.5 and not form)
                yield pd.DataFrame({"page_id": part["page_id"].to_numpy(), "url": part["url"].to_numpy(), "text": texts})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")
