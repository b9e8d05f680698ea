"""Token counts by heap-and-linked-list byte-pair merging, without producing token ids.

A text's count is its initial symbols minus the merges done: every word starts
as one symbol per byte, a heap yields the adjacent pair of lowest rank, and
each merge unlinks one symbol.  Words repeat, so a bounded cache keeps counts.

Rules, as the vocabulary file's own library applies them: added tokens inside
a text count as one token each; the rest is composed (NFC) and lower-cased,
white space separates and is dropped, and each match of the file's split
pattern is one word.  A null or empty text has no tokens.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import Kept, once_per_process, shipped_file

#: Unicode white space, for a character class; Python's own ``\s`` also takes the separators U+001C to U+001F.
SPACE = r"\t-\r" + "".join(map(chr, (0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class MergeCounter:
    """Counts tokens of texts by merging each word's symbols."""

    def __init__(self, tokenizer_json: str):
        import regex

        spec = json.loads(tokenizer_json)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.symbols = [vocab[c] for c in letters]
        self.last_symbols = [vocab[c + end] for c in letters]
        self.rank, self.merged = {}, []
        for n, (left, right) in enumerate(spec["model"]["merges"]):
            self.rank[vocab[left] << 20 | vocab[right]] = n
            self.merged.append(vocab[left + right])
        self.added = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words_of = regex.compile(pattern).findall
        self.chunks_of = re.compile(f"[^{SPACE}]+").findall
        self.by_word = Kept(self.merged_length)
        self.by_chunk = Kept(self.count_chunk)

    def count_chunk(self, chunk: str) -> int:
        """Tokens of a text without white space."""
        # A capital sigma has one lower-case form here, wherever it stands.
        normal = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return sum(map(self.by_word.__getitem__, self.words_of(normal)))

    def merged_length(self, text: str) -> int:
        """Symbols left of a word once no adjacent pair can be merged."""
        word = text.encode()
        at = [self.symbols[b] for b in word]
        at[-1] = self.last_symbols[word[-1]]
        left, n = len(at), len(at)
        rank = self.rank.get
        heap = []
        for i in range(n - 1):
            r = rank(at[i] << 20 | at[i + 1])
            if r is not None:
                heap.append((r, i))
        if not heap:
            return n
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            # Stale entries: the symbol is gone, or its pair has changed since.
            if at[i] < 0 or j >= n or rank(at[i] << 20 | at[j]) != r:
                continue
            at[i], at[j] = self.merged[r], -1
            after[i] = k = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if (r := rank(at[i] << 20 | at[k])) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank(at[h] << 20 | at[i])) is not None:
                heapq.heappush(heap, (r, h))
        return left

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if "<" in text and (found := self.added.findall(text)):
            return len(found) + sum(self.count_plain(part) for part in self.added.split(text))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        return sum(map(self.by_chunk.__getitem__, self.chunks_of(text)))


def token_count(spark: SparkSession, text: str | Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text (long; 0 for null), for the vocabulary in ``tokenizer_path``."""
    vocabulary = shipped_file(spark, tokenizer_path)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counter = once_per_process(f"merges {tokenizer_path}", lambda: MergeCounter(vocabulary.value))
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counted(text)
