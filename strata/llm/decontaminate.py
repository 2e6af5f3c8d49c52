"""Finding benchmark items inside documents: CGK embedding, bit-sampling LSH, exact edit distance."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from zlib import crc32

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.rows import unused, with_text_columns
from strata.sources.tables import read_table

# A passage holds an item if it differs by at most this share of the item's characters.
MOST_EDITS = 0.2
# Documents are embedded from every fourth word on, items from every word on.
STRIDE = 4
# Words of a window. Shorter items use the next shorter window; items with fewer words than
# the last window and the stride take are searched for exact copies only.
WINDOWS = (12, 6, 3)
# Hash tables and sampled positions in each. Where two embeddings differ at a fifth of
# the positions, one table finds the window with a chance of 0.8 ** 6 = 0.26; a longer item
# has several windows. The tables share a few independent walks: one that is thrown off by an
# edit near the start of a window doesn't spoil the others.
TABLES = 48
SAMPLES = 6
WALKS = 8
# Items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000

#: Lower-cases ASCII letters and blanks out every other ASCII character but digits.
NORMAL = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits; ASCII punctuation and layout don't count."""
    return text.translate(NORMAL).split()


def grams(text: str, size: int) -> Counter:
    return Counter(text[i : i + size] for i in range(len(text) - size + 1))


def may_match(item: str, known: dict[int, Counter], passage: str, edits: int) -> bool:
    """False only if ``passage`` lacks substrings that it must share with ``item`` at so many edits (one breaks at most ``size`` of them)."""
    return all(
        sum((known[size] & grams(passage, size)).values()) >= len(item) - size + 1 - size * edits for size in known
    )


def edits_within(item: str, passage: str, limit: int | None = None) -> int:
    """Least edit distance between ``item`` and any substring of ``passage`` (Myers' bit-parallel search).

    With a ``limit``, the search ends once the rest can't reach it; the result is then over the limit.
    """
    if item in passage:
        return 0
    n, at = len(item), defaultdict(int)
    for i, c in enumerate(item):
        at[c] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score, best = full, 0, n, n
    give_up = len(passage) + (n if limit is None else limit)
    for i, c in enumerate(passage):  # one column of the distance table per character, as bit vectors
        same = at.get(c, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(across | up)), up & across
        if fall & top:
            score -= 1
            if score < best:
                best = score
        elif rise & top:
            score += 1
            if score > give_up - i and best > score - (give_up - i):
                break
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return best


class ItemIndex:
    """Hash tables over the embedded windows of benchmark items."""

    def __init__(self, items: Sequence[tuple], most_edits: float = MOST_EDITS, seed: int = 5):
        self.most_edits = most_edits
        rng = np.random.default_rng(seed)
        steps = 2 * WINDOWS[0]
        #: Per walk, odd multipliers whose top bit decides if it moves on at a step: CGK's random functions.
        self.moves = rng.integers(0, 2**31, (WALKS, steps)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        #: For every window length and table, a position from each of ``SAMPLES`` equal parts of the walk.
        self.samples = {
            words: [[int(rng.integers(2 * words * k // SAMPLES, max(2 * words * (k + 1) // SAMPLES, 2 * words * k // SAMPLES + 1)))
                     for k in range(SAMPLES)] for _ in range(TABLES)] for words in WINDOWS
        }
        self.factors = rng.integers(0, 2**62, (TABLES, SAMPLES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        self.items = [(k, normal_words(text)) for k, text in items]
        self.grams: dict[int, dict[int, Counter]] = {}
        self.short = ahocorasick.Automaton()
        found = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            size = next((w for w in WINDOWS if w + STRIDE - 1 <= len(words)), None)
            if size:
                found[size] += [(i, o) for o in range(len(words) - size + 1)]
            elif words:
                name = b" ".join(words).decode()
                self.short.add_word(name, (name, [*self.short.get(name, ("", []))[1], i]))
        if self.short:
            self.short.make_automaton()
        codes, starts = self.codes([words for _, words in self.items])
        self.tables = {}
        for size, windows in found.items():
            keys = self.keys(codes, np.array([starts[i] + o for i, o in windows]), size)
            owners = np.array(windows)
            self.tables[size] = []
            for key in keys:
                order = np.argsort(key, kind="stable")
                seen = np.zeros(1 << 20, bool)
                seen[key >> np.uint64(44)] = True
                self.tables[size].append((key[order], owners[order], seen))

    @staticmethod
    def codes(texts: list[list[bytes]]) -> tuple[np.ndarray, list[int]]:
        """Word hashes of all texts in one array, each text followed by a gap, and where each begins."""
        out, starts, at = [], [], 0
        gap = np.zeros(2 * WINDOWS[0], np.uint32)
        for words in texts:
            starts.append(at)
            out += [np.fromiter(map(crc32, words), np.uint32, len(words)), gap]
            at += len(words) + len(gap)
        return np.concatenate(out) if out else gap, starts

    def keys(self, codes: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
        """Per table, the hash of the sampled positions of the CGK embedding of every window."""
        keys, end = [np.zeros(len(at), np.uint64) for _ in range(TABLES)], at + size
        for walk, moves in enumerate(self.moves):
            now = at
            for step in range(2 * size):
                code = np.where(now < end, codes[np.minimum(now, end - 1)], np.uint32(0))  # nothing behind the window counts
                for t in range(walk, TABLES, WALKS):
                    for k, position in enumerate(self.samples[size][t]):
                        if position == step:
                            keys[t] += (code + np.uint64(1)) * self.factors[t, k]
                now = now + ((code * moves[step]) >> np.uint32(31))
        return [k ^ (k << np.uint64(32)) for k in keys]

    def search(self, texts: Sequence[bytes]) -> list[list[dict]]:
        """For each text, the items it holds with their edit distance."""
        words = [normal_words(t) for t in texts]
        codes, starts = self.codes(words)
        owner = np.repeat(np.arange(len(words)), [-(-len(w) // STRIDE) for w in words])
        first = np.array(starts, np.int64)
        per_text = np.bincount(owner, minlength=len(words))
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
        candidates = defaultdict(set)
        for size, tables in self.tables.items():
            for key, (known, owners, seen) in zip(self.keys(codes, first[owner] + offset, size), tables):
                near = np.flatnonzero(seen[key >> np.uint64(44)])
                low, high = np.searchsorted(known, key[near]), np.searchsorted(known, key[near], "right")
                same = np.flatnonzero(low < high)
                for i, a, b in zip(near[same].tolist(), low[same].tolist(), high[same].tolist()):
                    for j in range(a, b):
                        item, at = owners[j]
                        candidates[int(owner[i]), int(item)].add(int(offset[i]) - int(at))
        found = [self.exact(w) if self.short else [] for w in words]
        for (text, item), places in sorted(candidates.items()):
            edits = self.verify(words[text], item, places)
            if edits is not None:
                found[text].append({"item_id": self.items[item][0], "edits": edits})
        return found

    def exact(self, words: list[bytes]) -> list[dict]:
        """The items too short for a window that a text holds word for word."""
        text, found = b" ".join(words).decode(), set()
        for last, (name, items) in self.short.iter(text):
            edges = text[max(last - len(name), 0) : last - len(name) + 2], text[last : last + 2]
            # Letters and digits of ASCII end at a blank; other scripts may go on without one.
            if last - len(name) < 0 or not (edges[0].isascii() and edges[0].isalnum()):
                if last + 1 == len(text) or not (edges[1].isascii() and edges[1].isalnum()):
                    found.update(items)
        return [{"item_id": self.items[i][0], "edits": 0} for i in sorted(found)]

    def verify(self, words: list[bytes], item: int, places: set[int]) -> int | None:
        """The first distance within the limit at the places proposed for an item."""
        wanted = b" ".join(self.items[item][1]).decode()
        limit = int(self.most_edits * len(wanted))
        if item not in self.grams:
            self.grams[item] = {size: grams(wanted, size) for size in (4, 3)}
        slack = int(len(self.items[item][1]) * self.most_edits) + STRIDE
        done = None
        for place in sorted(places):
            if done is not None and place - done <= slack // 2:  # that passage held this place too
                continue
            done = place
            part = words[max(0, place - slack) : place + len(self.items[item][1]) + slack]
            passage = b" ".join(part).decode()
            if may_match(wanted, self.grams[item], passage, limit) and (edits := edits_within(wanted, passage, limit)) <= limit:
                return edits
        return None


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    carry: Sequence[str] | None = None, most_edits: float = MOST_EDITS,
) -> DataFrame:
    """``docs`` with ``leaks``: the items found in each whole text and the edit distance of the passage.

    Items are the stated query set; each pass over the documents ships a block
    of at most about ``ITEMS_PER_PASS`` to all tasks. Case, punctuation and
    layout are ignored on both sides. Null or wordless texts hold nothing;
    items of very few words are found as exact copies only. Repeated
    rows get equal results, an empty table an empty one. An existing column ``leaks`` is replaced; ``carry`` names the columns to return.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c != "leaks"]
    kind = T.ArrayType(T.StructType([T.StructField("item_id", items.schema[item_id].dataType), T.StructField("edits", T.LongType())]))
    wanted = items.where(F.col(item_text).isNotNull()).select(F.col(item_id), F.encode(item_text, "UTF-8").alias("t"))
    passes = max(1, -(-wanted.count() // ITEMS_PER_PASS))
    found = docs.withColumn("leaks", F.lit(None).cast(kind))
    earlier = unused(docs, "earlier")
    for k in range(passes):
        block = [tuple(r) for r in wanted.where(F.pmod(F.xxhash64("t"), F.lit(passes)) == k).collect()]
        before = found.withColumnRenamed("leaks", earlier)
        search = _Search(block, most_edits)
        needed = dict.fromkeys([*kept, *[text] * (k + 1 < passes), earlier])  # later passes read the text again
        found = with_text_columns(before, text, T.StructType([T.StructField("leaks", kind)]), search, list(needed))
        found = found.withColumn("leaks", F.concat(F.coalesce(earlier, F.array().cast(kind)), "leaks")).drop(earlier)
    return found.select(*[F.col(f"`{c}`") for c in kept], "leaks")


class _Search:
    """Builds the index once in each task."""

    def __init__(self, items: list[tuple], most_edits: float):
        self.items, self.most_edits, self.index = items, most_edits, None

    def __call__(self, texts: Sequence[bytes]) -> list[list]:
        self.index = self.index or ItemIndex(self.items, self.most_edits)
        return [self.index.search(texts)]


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    return find_items(docs, items, **options).where(F.size("leaks") == 0).drop("leaks")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, sf_dir, "benchmark"), carry=["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
