"""Token-id files holding one wavelet matrix per shard.

A wavelet matrix keeps a token sequence as one bit-plane per id bit, each
reordered by the bits above it. Ranks over the planes answer, without
unpacking the shard: which token stands at a place, how often a token occurs
before a place, and where its n-th occurrence is.

Files are Parquet, so any store that Spark writes to will do and a lost
executor's files are written again. Each row is one shard: its document ids,
their token counts and the compressed bit-planes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundtrack.llm.common import read_table
from groundtrack.session import fresh_dir

#: A shard closes once it holds this many tokens; documents are never split.
SHARD_TOKENS = 2_000_000
END_ID = 2
#: Bytes of text that are split into words together.
_PIECE_BYTES = 4_000_000
_KNOWN_BYTES = 4_000_000
_SHARD_SCHEMA = ("part int, part_start long, n_tokens long, bits int, doc_ids binary, doc_tokens binary, "
                 "planes array<binary>")

# Tokens of byte-level BPE never reach from a visible character into the blank or line end after it,
# nor from a letter or digit into a punctuation mark. Texts are cut into words there.
_BLANK, _MARK = 1, 2
_BLANKS, _MARKS = b" \n", b",.;:!?)"
#: What may be cut off after an ASCII character.
_AFTER = np.array([(33 <= x < 127) * _BLANK + chr(x).isalnum() * (x < 128) * _MARK for x in range(256)], np.uint8)
#: The last byte but one of characters that can be white space and are not ASCII.
_UNSURE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def _offsets_and_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value starts and the last one ends, and the bytes of all values."""
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(len(values) + 1, np.int64), np.empty(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64)[values.offset: values.offset + len(values) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]


class WordEncoder:
    """Token ids of whole texts by a byte-level BPE tokenizer. Each word is encoded once and remembered."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = self.tokenizer.get_vocab_size()
        # A token is spelled with one character per byte.
        self._bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.vocabulary)])
        self._starts = np.zeros(256, np.uint8)
        self._starts[list(_BLANKS)], self._starts[list(_MARKS)] = _BLANK, _MARK
        # Added tokens are found as a whole, whatever they are made of.
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self._starts[list(token.content.encode())] = 0
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._held = 0

    def _learn(self, words: list[bytes]) -> None:
        joined, apart = [], []
        for word in words:
            text = word.decode()
            # Words that begin with a blank and end visibly can be encoded in one go and cut apart by their bytes.
            (joined if word[0] in _BLANKS and not text[-1].isspace() else apart).append(word)
        found = self.tokenizer.encode_batch_fast([b"".join(joined).decode(), *map(bytes.decode, apart)], add_special_tokens=False)
        self._known.update((x, np.array(y.ids, np.uint32).tobytes()) for x, y in zip(apart, found[1:]))
        ids = np.array(found[0].ids, np.uint32)
        ends = np.cumsum([len(x) for x in joined])
        cuts = [0, *((np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1) * 4).tolist()]
        data = ids.tobytes()
        self._known.update(zip(joined, map(data.__getitem__, map(slice, cuts, cuts[1:]))))

    def _ids(self, words: list[bytes]) -> list[bytes]:
        if self._held > _KNOWN_BYTES:
            # Words that are still in use move back from the older ones.
            self._known, self._older, self._held = {}, self._known, 0
        if unseen := [x for x in words if x not in self._known]:
            self._held += sum(map(len, unseen))
            self._known.update((x, self._older[x]) for x in unseen if x in self._older)
            if new := [x for x in unseen if x not in self._older]:
                self._learn(new)
        return list(map(self._known.__getitem__, words))

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Where words start, and the end of the last one."""
        at = np.flatnonzero(self._starts[data[1:]]) + 1
        before, earlier = data[at - 1], data[at - 2]
        after = _AFTER[before]
        wide = np.flatnonzero(before >= 128)
        before, earlier = before[wide], earlier[wide]
        # Of the characters that begin with 0xC3, all but the signs for times and divided by are letters.
        letters = (earlier == 0xC3) & (before != 0x97) & (before != 0xB7)
        after[wide] = ~_UNSURE[earlier] * _BLANK + letters * _MARK
        starts = np.zeros(len(data) + 1, bool)
        starts[at[after & self._starts[data[at]] > 0]] = True
        starts[offsets] = True
        return np.flatnonzero(starts)

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: empty), each followed by ``end``, and how many each text has."""
        offsets, data = _offsets_and_bytes(pc.fill_null(texts.cast(pa.large_binary()), b""))
        cuts = self._cuts(offsets, data)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        known = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        last = np.searchsorted(cuts, offsets[1:])
        places = np.insert(words.indices.to_numpy(), last, len(known))
        ends, ids = _offsets_and_bytes(pa.array([*known, end], pa.large_binary()).take(pa.array(places)))
        return ids.view(np.uint32), np.diff(ends[last + np.arange(1, len(last) + 1)], prepend=0) // 4

    def encode(self, text: str | None) -> bytes:
        """The ids as unsigned 32-bit integers."""
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()


@lru_cache(maxsize=1)
def _word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, with the words that it remembers."""
    return WordEncoder(tokenizer_json)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``_PIECE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _PIECE_BYTES, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


class WaveletMatrix:
    """Token sequence as bit-planes, highest bit first."""

    def __init__(self, planes: list[bytes], length: int):
        self.length = length
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]
        self.zeros = [length - int(np.bitwise_count(x).sum(dtype=np.int64)) for x in self.planes]

    @cached_property
    def ones(self) -> list[np.ndarray]:
        """Ones before each byte, so that a rank reads one count and one byte."""
        return [np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)]) for x in self.planes]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ids = [], ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            plane = (ids >> level) & 1 == 1
            planes.append(np.packbits(plane).tobytes())
            # Places are several times faster than masks, which the processor cannot predict.
            ids = np.concatenate([ids[np.flatnonzero(~plane)], ids[np.flatnonzero(plane)]])
        return cls(planes, len(ids))

    def _rank1(self, level: int, end: int) -> int:
        byte, rest = divmod(end, 8)
        partial = int(self.planes[level][byte]) >> (8 - rest) if rest else 0
        return int(self.ones[level][byte]) + partial.bit_count()

    def access(self, place: int) -> int:
        token = 0
        for level in range(len(self.planes)):
            ones = self._rank1(level, place)
            bit = self._rank1(level, place + 1) - ones
            token = token << 1 | bit
            place = self.zeros[level] + ones if bit else place - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self._rank1(level, start), self._rank1(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end``."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def select(self, token: int, number: int) -> int:
        """The place of occurrence ``number`` (from 0), found by bisection on counts."""
        if not 0 <= number < self.count(token):
            raise IndexError(number)
        low, high = 0, self.length
        while low + 1 < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle) > number else (middle, high)
        return low

    def ids(self) -> np.ndarray:
        """The whole sequence, put back in order plane by plane from the last."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            plane = np.unpackbits(self.planes[level], count=self.length).view(bool)
            earlier = np.empty_like(ids)
            earlier[np.flatnonzero(~plane)] = ids[: self.zeros[level]]
            earlier[np.flatnonzero(plane)] = ids[self.zeros[level]:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = earlier
        return ids.astype(np.uint32)


def write_token_files(documents: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text (null: empty), append ``end_id`` and write shards in ascending doc_id order.

    Rows with a null id are left out; repeated ids stand next to each other,
    ordered by text. ``tokenizer_json`` defines a byte-level BPE tokenizer.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = _word_encoder(shared.value), np.uint32(end_id).tobytes()
        bits = max(encoder.vocabulary - 1, end_id, 1).bit_length()
        part, start, parts, held = TaskContext.get().partitionId(), 0, [], 0

        def shard():
            doc_ids, sizes, ids = map(np.concatenate, zip(*parts))
            matrix = WaveletMatrix.build(ids, bits)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "part_start": [start], "n_tokens": [held], "bits": pa.array([bits], pa.int32()),
                "doc_ids": [doc_ids.tobytes()], "doc_tokens": [sizes.tobytes()], "planes": [[x.tobytes() for x in matrix.planes]]})

        for batch in batches:
            for piece in _pieces(batch):
                doc_ids = piece["doc_id"].to_numpy().astype(np.int64)
                ids, sizes = encoder.encode_all(piece["text"], end)
                while len(sizes):
                    ends = np.cumsum(sizes)
                    n = min(int(np.searchsorted(ends, SHARD_TOKENS - held)) + 1, len(sizes))
                    stop = int(ends[n - 1])
                    parts.append((doc_ids[:n], sizes[:n], ids[:stop]))
                    doc_ids, sizes, ids, held = doc_ids[n:], sizes[n:], ids[stop:], held + stop
                    if held >= SHARD_TOKENS:
                        yield shard()
                        start, parts, held = start + held, [], 0
        if parts:
            yield shard()

    ordered.where("doc_id is not null").mapInArrow(encode, _SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, from the files alone."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    # One row per written partition, so the running total stays small whatever the corpus.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.select("part", before.alias("offset"))

    def digest(frames):
        for frame in frames:
            for row in frame.itertuples():
                ids = WaveletMatrix(list(row.planes), row.n_tokens).ids().astype("<u4", copy=False)
                sizes = np.frombuffer(row.doc_tokens, np.int64)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({"part": row.part, "doc_id": np.frombuffer(row.doc_ids, np.int64),
                                    "place": row.part_start + ends - sizes, "n_tokens": sizes,
                                    "ids_crc32": [zlib.crc32(ids[b - n: b]) for b, n in zip(ends, sizes)]})

    found = shards.mapInPandas(digest, "part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("place") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and digest them from what was written."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), definition, path)
    return read_token_files(spark, path)
