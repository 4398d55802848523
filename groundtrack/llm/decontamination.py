"""Benchmark decontamination by q-gram lemma filtering.

A passage of m characters copied with at most e edits still shares at least
m - q + 1 - q * e of its q-grams, all close to one diagonal. Shared q-grams
are counted in overlapping diagonal bands; bands that reach the bound are
verified by alignment within the band.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import over_columns, read_table, utf8

Q = 8
EDIT_SHARE = 0.1
#: Benchmark text searched in one pass over the documents; larger benchmarks take several passes.
PASS_BYTES = 32 * 2**20
_SEPARATORS = bytes(32 if x < 48 or 58 <= x <= 96 or 123 <= x <= 127 else x for x in range(256))
_FILTER_BITS = 24


def plain(text: str | None) -> bytes:
    """Lower-case words separated by single blanks."""
    return b" ".join(utf8(text).lower().translate(_SEPARATORS).split())


def qgrams(data: bytes) -> np.ndarray:
    """The q-gram at each place as one integer."""
    count = len(data) - Q + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), Q).copy().view("<u8").ravel()


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def edit_budget(length: int) -> int:
    """Edits allowed in a passage: a tenth, or fewer where the lemma would ask for no shared q-gram."""
    return max(0, min(int(length * EDIT_SHARE), (length - Q) // Q))


def align(item: bytes, text: bytes, start: int, width: int) -> tuple[int, int, int]:
    """(edits, first, end) of ``item``'s best place in ``text`` on diagonals start .. start + width."""
    code = np.frombuffer(text, np.uint8)
    offsets = np.arange(width + 1)
    cost, first = np.where(start + offsets >= 0, 0, 10**6), start + offsets
    cost = np.where(start + offsets <= len(code), cost, 10**6)
    for row, byte in enumerate(item):
        at = start + row + offsets
        inside = (at >= 0) & (at < len(code))
        same = cost + np.where(inside & (code[np.clip(at, 0, len(code) - 1)] == byte), 0, np.where(inside, 1, 10**6))
        dropped = np.append(cost[1:] + 1, 10**6)
        origin = np.where(same <= dropped, first, np.append(first[1:], 0))
        cost = np.minimum(same, dropped)
        # Characters added in the text: the running minimum of cost - place.
        level = cost - offsets
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, offsets, 0))
        cost, first = lowest + offsets, origin[source]
    best = int(cost.argmin())
    return int(cost[best]), int(first[best]), start + len(item) + best


class PassageIndex:
    """The q-grams of benchmark items with their places."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = [x for x in items if len(x[1]) >= Q]
        self.short = [x for x in items if 0 < len(x[1]) < Q]
        grams = [qgrams(x[1]) for x in self.items]
        item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
        place = np.concatenate([np.arange(len(x)) for x in grams] or [np.zeros(0, np.int64)])
        every = np.concatenate(grams or [np.zeros(0, np.uint64)])
        lengths = np.array([len(x[1]) for x in self.items], np.int64)
        budgets = np.array([edit_budget(x) for x in lengths], np.int64)
        self.step, self.needed = budgets + 1, lengths - Q + 1 - Q * budgets
        # Keeps diagonals and the cells before them above zero.
        self.offset = int(lengths.max(initial=0)) * 2 + 2
        order = np.argsort(every, kind="stable")
        self.grams, self.item, self.place = every[order], item[order], place[order]
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[_slot(every)] = True

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, edits, first, end) of each item found, places in the plain text."""
        data = plain(text)
        # Items without a q-gram must stand there unchanged, as whole words.
        padded = b" " + data + b" "
        places = ((item, len(passage), padded.find(b" " + passage + b" ")) for item, passage in self.short)
        return [(item, 0, at, at + size) for item, size, at in places if at >= 0] + self._search(data)

    def _search(self, data: bytes) -> list[tuple[int, int, int, int]]:
        grams = qgrams(data)
        at = np.flatnonzero(self.present[_slot(grams)])
        low, high = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        counts = high - low
        if not counts.sum():
            return []
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        item, diagonal = self.item[entry], np.repeat(at, counts) - self.place[entry]
        # Every run of budget + 1 diagonals lies inside two neighbouring cells of one item.
        cells = (diagonal + self.offset) // self.step[item]
        # A passage's q-gram counts once per band, however often the text repeats it.
        marks = np.unique(np.concatenate([entry << 32 | cells, entry << 32 | (cells - 1)]))
        bands, hits = np.unique(self.item[marks >> 32] << 40 | (marks & 0xFFFFFFFF), return_counts=True)
        best: dict[int, tuple[int, int, int]] = {}
        for band in bands[hits >= self.needed[bands >> 40]].tolist():
            number, cell = band >> 40, band & ((1 << 40) - 1)
            passage, step = self.items[number][1], int(self.step[number])
            if best.get(number, (1,))[0] == 0:
                continue
            if (at := data.find(passage)) >= 0:
                best[number] = (0, at, at + len(passage))
                continue
            place = align(passage, data, cell * step - self.offset - step, 4 * step)
            if place[0] < step:
                best[number] = min(best.get(number, place), place)
        return [(self.items[number][0], *place) for number, place in sorted(best.items())]


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, first, end): benchmark items that stand in a document, at their best place.

    Null and empty texts hold nothing. Items under eight characters count only
    where they stand unchanged, as whole words.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + int(size) // PASS_BYTES
    schema = "doc_id long, item_id long, edits int, first long, end long"

    def search(number: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        texts = documents.sparkSession.sparkContext.broadcast([(row[0], plain(row[1])) for row in part.collect()])
        index: list[PassageIndex] = []

        def run(frame: pd.DataFrame) -> pd.DataFrame:
            if not index:
                index.append(PassageIndex(texts.value))
            return pd.DataFrame([(doc_id, *x) for doc_id, text in zip(frame["doc_id"], frame["text"]) for x in index[0].search(text)],
                                columns=["doc_id", "item_id", "edits", "first", "end"])

        return documents.select("doc_id", "text").mapInPandas(lambda frames: over_columns(frames, run), schema)

    return reduce(DataFrame.unionByName, [search(number) for number in range(passes)])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
