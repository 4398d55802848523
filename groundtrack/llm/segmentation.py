"""N-best SentencePiece segmentation.

A text's pieces form a lattice. A forward Viterbi pass gives the best score up
to every place; a backward A* search from the end uses these as its exact
estimate, so paths leave the queue in order of their whole score.

Where no piece reaches from one word into the next, each word is scored once
and remembered. The forward pass also tells what a word's second path costs,
and a text's n best paths differ from the best one only in the n - 1 words
where that costs least: only those are searched.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import read_table

BLANK = "▁"
PATHS = 2
#: How much flatter than by Zipf's plain law the most frequent pieces are spread.
RANK_SHIFT = 100
#: Characters of the words whose best path is remembered.
_KNOWN_CHARACTERS = 4_000_000
#: Ways to split a text into words, finest first.
_SPLITS = [re.compile(x) for x in (
    f"{BLANK}*(?:[^\\W\\d_²]+|\\d+|(?:[^{BLANK}\\w]|[_²])+)|{BLANK}+",
    f"{BLANK}*[^{BLANK}]+|{BLANK}+",
    "(?s).+")]


class PieceLattice:
    """Pieces with scores; characters without a piece fall back to byte pieces or the unknown id."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: dict[int, int] | None = None, unknown: int = 0):
        self.byte_ids, self.unknown = byte_ids or {}, unknown
        # One dictionary per beginning of a piece, by next character; "" holds the piece that ends there.
        self._trie: dict = {}
        for piece, value in pieces.items():
            node = self._trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = value
        self.worst = min((x[1] for x in pieces.values()), default=0.0) - 10
        self._split = next(x for x in _SPLITS if all(len(x.findall(piece)) < 2 for piece in pieces))
        self._texts = ({unknown: "\N{REPLACEMENT CHARACTER}".encode()}
                       | {i: x.replace(BLANK, " ").encode() for x, (i, _) in pieces.items()}
                       | {i: bytes([b]) for b, i in self.byte_ids.items()})
        self._known: dict[str, tuple[bytes, float, float]] = {}
        self._held = 0

    @classmethod
    def load(cls, model: bytes) -> PieceLattice:
        """The lattice of a SentencePiece model.

        Unigram models score pieces by their log probability. BPE models only
        number them by merge, the most frequent first; by the law of Zipf and
        Mandelbrot the log probability of number r is about -log(r + shift).
        """
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        scores = {i: sp.get_score(i) for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        if all(x <= 0 and x == int(x) for x in scores.values()):
            scores = {i: -math.log(RANK_SHIFT - x) for i, x in scores.items()}
        return cls({sp.id_to_piece(i): (i, x) for i, x in scores.items()},
                   {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}, sp.unk_id())

    def best_path(self, word: str) -> tuple[bytes, float, float]:
        """Ids of the best segmentation, its score, and how much less the second best scores."""
        size, low = len(word), float("-inf")
        best, second, back = [0.0] + [low] * size, [low] * (size + 1), [(0, -1)] * (size + 1)
        for start, character in enumerate(word):
            here, end, node = best[start], start + 1, self._trie.get(character)
            found = (-1, self.worst) if node is None else node.get("") or (-1, self.worst)
            while True:
                if found:
                    score = here + found[1]
                    if score > best[end]:
                        second[end], best[end], back[end] = best[end], score, (start, found[0])
                    elif score > second[end]:
                        second[end] = score
                if end == size or node is None:
                    break
                node = node.get(word[end])
                if node is None:
                    break
                end += 1
                found = node.get("")
        # The second path leaves the best one at one place and is the best path before it.
        ids, place, loss = [], size, float("inf")
        while place:
            loss = min(loss, best[place] - second[place])
            place, number = back[place]
            ids.extend([number] if number >= 0 else reversed(self._fallback(word[place])))
        return array("i", reversed(ids)).tobytes(), best[size], loss

    def word_paths(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations with their scores, best first."""
        size = len(word)
        best, edges = [0.0] + [float("-inf")] * size, [[] for _ in range(size + 1)]
        for start in range(size):
            here = best[start]
            node = self._trie
            for end in range(start + 1, size + 1):
                node = node.get(word[end - 1], {})
                found = node.get("") or (None if end > start + 1 else (-1, self.worst))
                if found:
                    edges[end].append((start, *found))
                    best[end] = max(best[end], here + found[1])
                if not node:
                    break
        queue, made, paths = [(-best[size], 0, size, 0.0, None)], 0, []
        while queue and len(paths) < n:
            cost, _, place, behind, path = heapq.heappop(queue)
            if not place:
                ids = []
                while path:
                    start, piece, path = path
                    ids += [piece] if piece >= 0 else self._fallback(word[start])
                paths.append((-cost, ids))
                continue
            for start, piece, score in edges[place]:
                made += 1
                heapq.heappush(queue, (-(best[start] + score + behind), made, start, score + behind, (start, piece, path)))
        return paths

    def _fallback(self, character: str) -> list[int]:
        data = character.encode("utf-8", "replace")
        return [self.byte_ids[x] for x in data] if self.byte_ids else [self.unknown]

    def _paths(self, text: str, n: int) -> tuple[tuple[bytes, ...], float, list[tuple[float, dict[int, bytes]]]]:
        """The words' best ids, their score, and the n cheapest (loss against it, other ids by word number)."""
        words, known = self._split.findall(BLANK + text.replace(" ", BLANK)), self._known
        if self._held > _KNOWN_CHARACTERS:
            known.clear()
            self._held = 0
        for word in set(words).difference(known):
            known[word] = self.best_path(word)
            self._held += len(word)
        ids, scores, losses = zip(*map(known.__getitem__, words))
        choices: list[tuple[float, int, dict[int, bytes]]] = [(0.0, 0, {})]
        if n > 1:
            for i in np.argsort(np.array(losses), kind="stable")[: n - 1].tolist():
                paths = [(score, array("i", x).tobytes()) for score, x in self.word_paths(words[i], n)]
                # Of several best paths with one score, the search may meet another one first.
                others = [x for x in paths if x[1] != ids[i]][: n - 1]
                every = [(loss + less, changed | more) for loss, _, changed in choices
                         for less, more in [(0.0, {}), *((paths[0][0] - score, {i: x}) for score, x in others)]]
                choices = heapq.nsmallest(n, [(loss, k, changed) for k, (loss, changed) in enumerate(every)])
        return ids, sum(scores), [(loss, changed) for loss, _, changed in choices]

    def encode(self, text: str | None, n: int = PATHS) -> list[tuple[float, np.ndarray]]:
        """Scores and ids of the n best segmentations of a whole text, best first; one empty path for an empty text."""
        if not text:
            return [(0.0, np.zeros(0, np.int32))]
        ids, score, choices = self._paths(text, n)
        found = []
        for loss, changed in choices:
            path = list(ids)
            for i, other in changed.items():
                path[i] = other
            found.append((score - loss, np.frombuffer(b"".join(path), np.int32)))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; byte pieces join into characters."""
        return b"".join(map(self._texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


def segment(documents: DataFrame, model: bytes, paths: int = PATHS) -> DataFrame:
    """Per row: doc_id, ids of the best path and of the next best ones, scores of all, and whether decoding gives the text back.

    ``path_scores`` starts with the best path; ``other_ids`` holds the ids of the paths after it, in the same order.
    Null and empty texts have no ids and score 0. Only texts that hold the
    blank sign itself do not come back exactly: it decodes to a space.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        lattice = PieceLattice.load(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist()
                found = [lattice.encode(text, paths) for text in texts]
                best = [x[0][1] for x in found]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "ids": _lists(best, _joined(best)),
                    "n_tokens": pa.array([len(x) for x in best], pa.int64()),
                    "path_scores": pa.array([[score for score, _ in x] for x in found], pa.list_(pa.float64())),
                    "exact": pa.array([lattice.decode(x.tolist()) == (text or "") for x, text in zip(best, texts)]),
                    "other_ids": _lists([x[1:] for x in found], _lists(
                        others := [ids for x in found for _, ids in x[1:]], _joined(others)))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, n_tokens long, path_scores array<double>, exact boolean, other_ids array<array<int>>")


def _joined(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.int32), *parts]))


def _lists(parts: list, values: pa.Array) -> pa.Array:
    """``values`` cut into lists as long as the parts."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), values)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best segmentations of every document."""
    return segment(read_table(spark, tables_dir, "documents"), read_model())
