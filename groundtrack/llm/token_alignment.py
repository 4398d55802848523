"""Align the tokens of two tokenizers and learn which ids stand for the same text.

Both tokenizers cover the same bytes of a text with other pieces. Sorted by
their start, all tokens form groups that end where a start reaches the running
maximum of the ends, so a group is a shortest stretch that both tokenizers cut
alike. Tokens of one group are linked. How many documents link two ids tells
how well one id translates into the other.

Neither tokenizer has tokens that reach from a visible character into a
following blank or line end, so each word is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import read_table, stored

BLANK = "▁"
#: Most id pairs whose document counts are sent to every task: 16 bytes each. Rarer pairs are looked up by a join.
SHARED_PAIRS = 1_000_000
_KNOWN_CHARACTERS = 3_000_000
_WORDS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_BATCH = 200
#: New words that are encoded in one go.
_TOGETHER = 4000


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level tokenizers write for each byte, as a map back to the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


def overlap_groups(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of each A and each B token, given their byte ranges; tokens whose ranges overlap share a group."""
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks) - 1
    return groups[: len(starts_a)], groups[len(starts_a):]


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start .. start + size`` of every span, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class WordAligner:
    """Aligned tokens per word; texts are put together from their words."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_bpe)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        byte = byte_characters()
        spelled = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self._bytes_a = [bytes(map(byte.__getitem__, x)) if all(map(byte.__contains__, x)) else x.encode() for x in spelled]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(x[3:-1], 16)]) if self._b.is_byte(i) else x.replace(BLANK, " ").encode() for i, x in enumerate(pieces)]
        self._sizes_a, self._sizes_b = (np.array([len(x) for x in sizes]) for sizes in (self._bytes_a, self._bytes_b))
        #: Pairs are held as one number: A id * this + B id.
        self.factor = len(pieces)
        self._most = max(len(spelled), len(pieces))
        self._signed = [f"{i}{sign}" for sign in ",|;" for i in range(self._most)]
        # A piece with a blank or line end inside would reach over two words: then whole texts count as one word.
        self._split = re.compile("(?s).+") if any(re.search(f"[^{BLANK}\n][{BLANK}\n]", x) for x in pieces) else _WORDS
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._held = 0
        self._groups: list[str] = []
        #: Per word: A tokens, B tokens, groups, links, whether its bytes differ, and its span of pairs.
        self._figures = np.zeros((0, 5), np.int64)
        self._pair_starts = self._pair_sizes = self._pairs = self._times = np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align new words: those that end visibly in one go, others each on its own."""
        self._held += sum(map(len, words))
        plain = [x for x in words if not x[-1].isspace()] if self._split is _WORDS else []
        alone = [[x] for x in set(words).difference(plain)]
        for some in [plain[i: i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)] + alone:
            # The dot keeps the blank that both tokenizers see at the start of a text apart from the first word.
            dot = "." if self._split is _WORDS else ""
            self._align(some, dot + "".join(some) if dot else some[0][1:], len(f" {dot}") if dot else 0)

    def _align(self, words: list[str], text: str, skipped: int) -> None:
        data = f" {text}".encode("utf-8", "replace")
        ids_a = np.array(self._a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, np.int64)
        ids_b = np.array(self._b.encode(text, num_threads=1), np.int64)
        if (b"".join(map(self._bytes_a.__getitem__, ids_a)) != data or b"".join(map(self._bytes_b.__getitem__, ids_b)) != data):
            if len(words) > 1:
                # Some word does not come back from its tokens: find it by halves.
                for half in (words[: len(words) // 2], words[len(words) // 2:]):
                    self._align(half, "." + "".join(half), skipped)
                return
            self._add(words, np.array([[0, 0, 0, 0, 1]]), [""], np.zeros(1, np.int64), *[np.zeros(0, np.int64)] * 2)
            return
        ends_a, ends_b = np.cumsum(self._sizes_a[ids_a]), np.cumsum(self._sizes_b[ids_b])
        kept_a, kept_b = ends_a > skipped, ends_b > skipped
        ids_a, ends_a, ids_b, ends_b = ids_a[kept_a], ends_a[kept_a], ids_b[kept_b], ends_b[kept_b]
        group_a, group_b = overlap_groups(ends_a - self._sizes_a[ids_a], ends_a, ends_b - self._sizes_b[ids_b], ends_b)
        n_groups = int(group_a[-1]) + 1
        in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        word_ends = np.cumsum([len(x.encode("utf-8", "replace")) for x in words]) + skipped
        last_a = np.cumsum(in_a) - 1
        word_of = np.searchsorted(word_ends, ends_a[last_a])
        figures = np.stack([np.bincount(word_of, x, len(words)).astype(np.int64) for x in (in_a, in_b, np.ones(n_groups), in_a * in_b)] + [np.zeros(len(words), np.int64)], 1)

        # Groups as text: the A ids of each before its B ids, every id with the sign that follows it.
        last_b = np.cumsum(in_b) - 1
        signs = np.zeros((2, len(ids_a) + len(ids_b)), np.int64)
        place_a, place_b = np.arange(len(ids_a)) + (last_b + 1 - in_b)[group_a], np.arange(len(ids_b)) + (last_a + 1)[group_b]
        signs[0, place_a], signs[0, place_b] = ids_a, ids_b
        signs[1, place_a[last_a]], signs[1, place_b[last_b]] = 1, 2
        signed = list(map(self._signed.__getitem__, (signs[0] + signs[1] * self._most).tolist()))
        cuts = [0, *np.cumsum(figures[:, 0] + figures[:, 1]).tolist()]

        # Equal ids of a group are counted before they are paired, so long runs of one token stay small.
        keys_a, times_a = _counted(group_a * len(self._bytes_a) + ids_a, np.ones(len(ids_a), np.int64))
        keys_b, times_b = _counted(group_b * self.factor + ids_b, np.ones(len(ids_b), np.int64))
        group, partners = keys_a // len(self._bytes_a), np.bincount(keys_b // self.factor, minlength=n_groups)
        sizes = partners[group]
        b = _spans((np.cumsum(partners) - partners)[group], sizes)
        pairs = np.repeat(keys_a % len(self._bytes_a), sizes) * self.factor + keys_b[b] % self.factor
        self._add(words, figures, ["".join(signed[x:y]) for x, y in zip(cuts, cuts[1:])],
                  np.bincount(word_of[np.repeat(group, sizes)], minlength=len(words)), pairs, np.repeat(times_a, sizes) * times_b[b])

    def _add(self, words: list[str], figures: np.ndarray, groups: list[str], sizes: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._groups += groups
        self._figures = np.concatenate([self._figures, figures])
        self._pair_starts = np.concatenate([self._pair_starts, len(self._pairs) + np.cumsum(sizes) - sizes])
        self._pair_sizes = np.concatenate([self._pair_sizes, sizes])
        self._pairs, self._times = np.concatenate([self._pairs, pairs]), np.concatenate([self._times, times])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: (A tokens, B tokens, groups, links) and the digest of its groups; then its number of distinct pairs, and these with how often each is linked."""
        words = [self._split.findall(f" {text}") if text else [] for text in texts]
        if self._held > _KNOWN_CHARACTERS:
            self._forget()
        if unseen := set().union(*words).difference(self._known):
            self._learn(list(unseen))
        numbers = [list(map(self._known.__getitem__, x)) for x in words]
        text_of = np.repeat(np.arange(len(texts)), [len(x) for x in words])
        flat = np.fromiter(chain.from_iterable(numbers), np.int64, len(text_of))
        differ = np.bincount(text_of, self._figures[flat, 4], len(texts)) > 0
        flat, text_of = flat[~differ[text_of]], text_of[~differ[text_of]]
        figures = np.stack([np.bincount(text_of, self._figures[flat, i], len(texts)).astype(np.int64) for i in range(4)], 1)
        digests = ["" if bad or not x else hashlib.sha256("".join(map(self._groups.__getitem__, x))[:-1].encode()).hexdigest()
                   for x, bad in zip(numbers, differ.tolist())]

        seen, times = _counted(text_of * len(self._known) + flat, np.ones(len(flat), np.int64))
        text, word = np.divmod(seen, max(len(self._known), 1))
        sizes = self._pair_sizes[word]
        places = _spans(self._pair_starts[word], sizes)
        every = len(self._bytes_a) * self.factor
        keys, linked = _counted(np.repeat(text, sizes) * every + self._pairs[places], np.repeat(times, sizes) * self._times[places])
        return figures, digests, np.bincount(keys // every, minlength=len(texts)), keys % every, linked


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


_LINKS = pa.struct([("pair", pa.int64()), ("times", pa.int64())])


def _links(sizes: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.Array:
    return _lists(sizes, pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], fields=list(_LINKS)))


def align_texts(documents: DataFrame, byte_bpe: str, piece_model: bytes) -> DataFrame:
    """Per row: doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and ``links``, its distinct id pairs with how often each is linked.

    ``byte_bpe`` defines a byte-level BPE tokenizer, ``piece_model`` is a
    SentencePiece model. Both see the text after one blank. Null and empty
    texts, and those whose bytes a tokenizer does not keep, have no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast((byte_bpe, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = WordAligner(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                figures, digests, sizes, pairs, times = aligner.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, figures.T.copy()), pa.array(digests, pa.string()), _links(sizes, pairs, times)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<pair: long, times: long>>")


def pair_counts(aligned: DataFrame, factor: int) -> DataFrame:
    """(pair, n, best): how many rows link each id pair, and whether no pair of the same A id has more."""
    counts = stored(aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    a_id = F.floor(F.col("pair") / factor)
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("n").alias("highest"))
    return stored(counts.withColumn("a_id", a_id).join(highest, "a_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "best-pairs")


def score_links(aligned: DataFrame, counts: DataFrame, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """``aligned`` with n_best, its links to a best partner, and count_sum, the counts of all its links added up.

    The most frequent pairs are sent to every task, up to ``shared_pairs`` of
    them; links of rarer ones are joined with their counts.
    """
    # Counts are grouped by their power of two, so that choosing the frequent ones takes a few rows.
    power = F.floor(F.log2("n"))
    least, room = None, shared_pairs
    for row in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["power"]
    frequent = counts.where(power >= least if least is not None else F.lit(False)).orderBy("pair").toPandas()
    table = aligned.sparkSession.sparkContext.broadcast(
        (frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), frequent["best"].to_numpy(bool)))
    names = [x for x in aligned.columns if x != "links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for batch in batches:
            links = batch.column("links")
            sizes, links = links.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), links.flatten()
            pairs, times = (links.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            row_of, place = np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(known, pairs)
            found = place < len(known)
            found[found] = known[place[found]] == pairs[found]
            hit_rows, hits, hit_times = row_of[found], place[found], times[found]
            totals = np.zeros((2, len(sizes)), np.int64)
            np.add.at(totals[0], hit_rows, hit_times * best[hits])
            np.add.at(totals[1], hit_rows, hit_times * n[hits])
            rare = _links(np.bincount(row_of[~found], minlength=len(sizes)), pairs[~found], times[~found])
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), *map(pa.array, totals), rare], [*names, "n_best", "count_sum", "links"])

    schema = aligned.select(names).schema.add("n_best", "long").add("count_sum", "long").add(aligned.schema["links"])
    scored = aligned.select(*names, "links").mapInArrow(look_up, schema)
    if room >= 0:
        return scored.drop("links")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "frequent-links")
    rare = (scored.select("row", F.inline("links")).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")))
    return scored.join(rare, "row", "left").select(
        *names, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def align_documents(documents: DataFrame, byte_bpe: str, piece_model: bytes, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """One row per document: its token, group and link counts, the digest of its groups, and how its links stand in the whole corpus.

    Rows with a repeated or null id are aligned and counted one by one.
    """
    from sentencepiece import SentencePieceProcessor

    aligned = stored(align_texts(documents, byte_bpe, piece_model), "aligned-texts")
    counts = pair_counts(aligned, SentencePieceProcessor(model_proto=piece_model).get_piece_size())
    return score_links(aligned, counts, shared_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all documents between the byte-level and the SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return align_documents(read_table(spark, tables_dir, "documents"), byte_bpe, file.read())
