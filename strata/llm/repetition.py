"""Quality rules on text that repeats itself, found with a suffix array of each document."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.llm.rows import with_text_columns
from strata.sources.tables import read_table

# A repeated substring counts from this many bytes.
LEAST_REPEAT = 64
# Largest share of a text that its repeated substrings may cover.
MOST_COVERED = 0.25
# Longest single repeat: this share of the text, but never less than the bytes below.
LONGEST_SHARE = 0.15
LONGEST_BYTES = 400

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

FIELDS = T.StructType([
    *[T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
    T.StructField("covered", T.DoubleType()),
    T.StructField("longest_repeat", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
])


def may_repeat(text: bytes, least: int) -> bool:
    """False only if no two windows of ``least`` bytes are equal (judged by hashes of the windows)."""
    h, width = np.frombuffer(text, np.uint8).astype(np.uint64), 1
    while width * 2 <= least:
        right = h[width:]
        h = h[:-width] * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29)))
        width *= 2
    h = np.sort(h)
    return bool((h[1:] == h[:-1]).any())


def repeats(text: bytes, least: int = LEAST_REPEAT) -> tuple[np.ndarray, np.ndarray]:
    """Offsets where a substring of ``least`` bytes or more starts that occurs elsewhere too, and its greatest length.

    Suffixes are ranked by their first 7 bytes, then by prefix doubling, where
    only suffixes still tied are sorted again. Neighbours in the resulting
    suffix array bound the longest-common-prefix intervals: the longest repeat
    from an offset is the longer of its common prefixes with both neighbours.
    """
    n, none = len(text), np.zeros(0, np.int64)
    if n <= least or not may_repeat(text, least):
        return none, none
    data = np.zeros(n + 7, np.int64)
    data[:n] = np.frombuffer(text, np.uint8)
    data[:n] += 1
    key = data[:n].copy()
    for i in range(1, 7):
        key <<= 9
        key |= data[i : n + i]
    rank = np.zeros(n + 1, np.int32)  # 1 + the place of the suffix's group in the suffix array; 0: the end
    at, start = np.arange(n), np.zeros(n, np.int64)
    width, levels = 7, []
    while True:
        order = np.argsort(key)
        at, key, start = at[order], key[order], start[order]
        new = np.ones(len(key), bool)
        np.not_equal(key[1:], key[:-1], out=new[1:])
        place = np.arange(len(key))
        first = np.maximum.accumulate(np.where(new, place, 0))
        group = np.ones(len(key), bool)
        np.not_equal(start[1:], start[:-1], out=group[1:])
        rank[at] = start + first - np.maximum.accumulate(np.where(group, place, 0)) + 1
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = at[tied]
        if width <= least:
            repeated = at
        levels.append((width, rank.copy()))
        if not len(at):
            break
        start = rank[at].astype(np.int64) - 1
        key = (start << 32) | rank[np.minimum(at + width, n)]
        width *= 2
    if not len(repeated):
        return none, none
    ordered = repeated[np.argsort(rank[repeated])]
    common = _common_prefixes(data, levels, ordered[:-1], ordered[1:])
    longest = np.maximum(np.append(common, 0), np.append(0, common))
    long = longest >= least
    return ordered[long], longest[long]


def _common_prefixes(data: np.ndarray, levels: list, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``left`` and ``right``, pair by pair."""
    common = np.zeros(len(left), np.int64)
    for width, rank in reversed(levels):
        common += width * (rank[left + common] == rank[right + common])
    for _ in range(6):
        a, b = data[left + common], data[right + common]
        same = (a == b) & (a > 0)
        if not same.any():
            break
        common += same
    return common


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur twice or more in the text."""
    runs = list(zip(*[words[i:] for i in range(WINDOW)]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    total = end = 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            total += i + WINDOW - max(i, end)
            end = i + WINDOW
    return total


def measure(text: bytes) -> tuple:
    """One text's values for ``FIELDS``."""
    words = text.split()  # of bytes: at blanks and ASCII line breaks only
    seen, dup_lines = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            dup_lines += bool(line.split())
        seen.add(line)
    joined = np.frombuffer(b"".join(words), np.uint8)
    chars = len(joined) - int(np.count_nonzero((joined & 0xC0) == 0x80))
    n_repeat = repeated_words(words)
    at, length = repeats(text)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + length, -1)
    covered = np.count_nonzero(np.cumsum(edges)) / max(len(text), 1) if len(at) else 0.0
    longest = int(length.max(initial=0))
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    fine = covered <= MOST_COVERED and longest <= max(LONGEST_BYTES, LONGEST_SHARE * len(text))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, dup_lines, n_repeat, covered, longest, failed, fine and not failed


def judge_repetition(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with word, symbol and repetition counts of every whole text and the verdict ``kept``.

    ``covered`` is the share of bytes inside maximal repeated substrings,
    ``longest_repeat`` the length of the longest one. ``base_failed`` texts
    have under ten words or over a fifth of them in repeated five-word
    windows; ``kept`` texts pass that and both limits on repeated substrings.

    A null text counts as empty: no words, not kept. Repeated rows get equal
    results, an empty table an empty one. Input columns named like a result
    column are replaced; ``carry`` names those to return (default all).
    """
    return with_text_columns(docs, text, FIELDS, lambda texts: list(zip(*map(measure, texts))), carry)


def repetition_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return judge_repetition(docs, carry=["doc_id"])
