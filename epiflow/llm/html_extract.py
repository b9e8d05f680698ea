"""Main text of web pages: a linear-chain conditional random field over DOM leaf blocks.

A page is read into blocks, the pieces of text between block-level tags.  Each
block has features of its ancestors (tags, words of their ``class`` and ``id``)
and of its text; the chain decides between main text and the rest for all
blocks of a page at once (Viterbi).  The model is trained on the labelled pages
of ``labelled_pages.py`` within seconds.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A tag from its ``<`` on.  Quotes only count after ``=``; nothing is read twice.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[a-z]+")

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript title textarea select svg iframe".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements inside a line of text, formulas included; every other tag ends a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br canvas cite code data del dfn em font i img ins kbd label mark object q ruby rb rp
rt s samp small span strike strong sub sup time tt u var wbr
math mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mpadded semantics annotation""".split())

#: What a start tag closes besides paragraphs.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """A leaf block: its text, the innermost tag, features of all tags around it, and the characters that are links."""

    text: str
    tag: str
    around: frozenset[str]
    linked: int
    labelled: bool = False


def read_blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """Blocks of a page in order, with character references decoded and white space reduced to single spaces.

    Features of the surrounding tags that aren't ``known`` are left out, if that is
    given.  The work grows with the page's length, however deeply its tags are nested and whatever stays open.
    """
    stack: list[tuple[str, frozenset[str], bool]] = [("none", frozenset(), False)]
    opened: Counter[str] = Counter()
    out: list[Block] = []
    parts: list[str] = []
    linked = link = 0  # link: the depth at which a link was opened

    def end_block():
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                tag, around, labelled = stack[-1]
                out.append(Block(text, tag, around, min(linked, len(text)), labelled))
            parts, linked = [], 0

    def add(text):
        nonlocal linked
        parts.append(text)
        if link:
            linked += len(text.strip())

    def close():
        nonlocal link
        opened[stack.pop()[0]] -= 1
        if link > len(stack):
            link = 0

    at, size = 0, len(page)
    while at < size:
        start = page.find("<", at)
        if start != at:
            add(page[at:start] if start > 0 else page[at:])
        if start < 0:
            break
        after = page[start + 1:start + 3].lstrip("/")[:1]
        if page.startswith(("<!", "<?", "</"), start) and not (after.isascii() and after.isalpha()):
            comment = page.startswith("<!--", start)
            end = page.find("-->" if comment else ">", start + 2)
            at = end + (3 if comment else 1) if end >= 0 else size
            continue
        if not (after.isascii() and after.isalpha()) or page.startswith("<//", start):
            add("<")
            at = start + 1
            continue
        found = TAG.match(page, start)
        if not found:  # a tag that the page's end cuts off is no text
            break
        at = found.end()
        ends, name, attributes = found[1], found[2].lower(), found[3]
        if name in HIDDEN:
            end_block()
            if not ends and not attributes.rstrip().endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else size
        elif name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                link = 0 if ends else len(stack)
        else:
            end_block()
            if ends:
                if opened[name]:
                    while stack[-1][0] != name:
                        close()
                    close()
            elif name not in VOID:
                # A paragraph ends where another block starts, and so does a head that was left open.
                while stack[-1][0] in CLOSES.get(name, ()) or stack[-1][0] in ("p", "head"):
                    close()
                _, around, labelled = stack[-1]
                names = " ".join(v.lower() for _, v in NAMES.findall(attributes)) if attributes else ""
                own = {f"in {name}", *(f"named {word}" for word in WORD.findall(names))}
                own = {f for f in own - around if known is None or f in known}
                stack.append((name, around | own if own else around, labelled or "data-main" in attributes))
                opened[name] += 1
    end_block()
    return out


def block_features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    text, size = block.text, len(block.text)
    out = ["any", f"tag {block.tag}", f"words {min(5, len(text.split()).bit_length() - 1)}", f"linked {4 * block.linked // size}", *block.around]
    if text[-1] in ".!?:;\"')":
        out.append("ends")
    if "\N{COPYRIGHT SIGN}" in text:
        out.append("copyright")
    return out


@dataclass
class BlockChain:
    """Weights of a two-state chain: state 1 is main text."""

    weights: dict[str, tuple[float, float]]
    start: np.ndarray
    step: np.ndarray

    def main(self, blocks: list[Block]) -> list[bool]:
        """Most likely states of a page's blocks (Viterbi)."""
        none = (0.0, 0.0)
        s0, s1 = self.start.tolist()
        (a00, a01), (a10, a11) = self.step.tolist()
        back = []
        for i, block in enumerate(blocks):
            e0 = e1 = 0.0
            for f in block_features(block):
                w = self.weights.get(f, none)
                e0 += w[0]
                e1 += w[1]
            if i:
                to0, to1 = (s0 + a00 < s1 + a10), (s0 + a01 < s1 + a11)
                back.append((to0, to1))
                s0, s1 = max(s0 + a00, s1 + a10), max(s0 + a01, s1 + a11)
            s0, s1 = s0 + e0, s1 + e1
        if not blocks:
            return []
        state = s1 > s0
        out = [state]
        for to0, to1 in reversed(back):
            state = to1 if state else to0
            out.append(state)
        return out[::-1]

    def text(self, page: str | None) -> str:
        """Main text of a page, one line for each block."""
        blocks = read_blocks(page or "", known=self.weights)
        return "\n".join(b.text for b, main in zip(blocks, self.main(blocks)) if main)


def fit_chain(pages: list[str], steps: int = 150, rate: float = 0.1, ridge: float = 0.01) -> BlockChain:
    """Fit the chain to pages in which ``data-main`` marks the elements that hold main text.

    Maximises the pages' conditional likelihood by gradient steps; forward and
    backward sums run over all pages at once, block by block.
    """
    read = [b for b in map(read_blocks, pages) if b]
    features = sorted({f for blocks in read for b in blocks for f in block_features(b)})
    number = {f: k for k, f in enumerate(features)}
    n, longest = len(read), max(map(len, read))
    x = np.zeros((n, longest, len(features)), np.float32)
    y, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for p, blocks in enumerate(read):
        for t, b in enumerate(blocks):
            x[p, t, [number[f] for f in block_features(b)]] = 1
            y[p, t], real[p, t] = b.labelled, True
    states = np.eye(2)[y] * real[..., None]
    both = real[:, 1:]
    moves = np.einsum("pti,ptj,pt->ij", states[:, :-1], states[:, 1:], both)
    params = [np.zeros((len(features), 2)), np.zeros(2), np.zeros((2, 2))]
    sums = [np.zeros_like(p) for p in params]
    add = np.logaddexp.reduce
    for _ in range(steps):
        w, start, step = params
        e = x @ w
        forward, backward = np.zeros_like(e), np.zeros_like(e)
        forward[:, 0] = start + e[:, 0]
        for t in range(1, longest):
            forward[:, t] = np.where(real[:, t, None], add(forward[:, t - 1, :, None] + step, axis=1) + e[:, t], forward[:, t - 1])
        total = add(forward[:, -1], axis=1)
        for t in range(longest - 2, -1, -1):
            backward[:, t] = np.where(real[:, t + 1, None], add(step + (e[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2), 0)
        share = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = np.exp(forward[:, :-1, :, None] + step + (e + backward)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
        slopes = [np.einsum("ptf,pts->fs", x, states - share), (states - share)[:, 0].sum(0), moves - pair.sum((0, 1))]
        for p, s, g in zip(params, sums, slopes):
            g = g / n - ridge * p / 10
            s += g * g
            p += rate * g / np.sqrt(s + 1e-8)
    w, start, step = params
    return BlockChain({f: (float(w[k, 0]), float(w[k, 1])) for f, k in number.items()}, start, step)


def main_text(page: str | Column, chain: BlockChain) -> Column:
    """Main text of each page, blocks joined by line feeds; empty for null and for pages without any."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([chain.text(p) for p in pages], dtype=object)

    return extracted(page)
