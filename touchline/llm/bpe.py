"""Byte-level byte-pair encoding of texts, and decoding.

Each match of the split pattern is encoded by itself: the adjacent pair
whose joined bytes have the lowest rank is merged, leftmost first, until no
pair is in the vocabulary.  Matches that a worker has not met before are
merged together, very long ones by themselves.  Pending merges wait in a queue with one bucket of
positions per rank and a two-level bitmap over the buckets, so the next rank
is found with two find-first-set steps and a match of n bytes takes about
n log n steps, however long it is.

Token ids are stored packed, four little-endian bytes each, as training
shards keep them; :func:`unpack_ids` turns them into an array column.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from touchline.llm.words import in_slices, slice_edges, text_bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded matches kept per worker in each of two generations, and the longest match kept.
_CACHED, _CACHED_LENGTH = 150_000, 48
# Texts above this many characters are split lazily instead of into one list.
_LONG_TEXT = 1_000_000
# Characters of texts whose new matches are encoded together.
_TOGETHER = 2_500_000
# The same for jobs that store token ids among other steps: their workers stay small, for slightly more work.
_FEW_CACHED, _FEW_TOGETHER = 50_000, 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Maps a match of the split pattern to its packed ids, encoding it on first use."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cached: int = _CACHED):
        super().__init__()
        self.cached = cached
        self.ranks = ranks
        self.older: dict[str, bytes] = {}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.size = max(ranks.values()) + 1

    # Workers that only decode never build the first two, others never the last.
    @functools.cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)])

    @functools.cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that join to a token, as first * size + second, in order, and their ranks."""
        ranks = self.ranks
        found = ((ranks[token[:i]] * self.size + ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        pairs = np.fromiter(found, dtype=[("pair", np.int64), ("rank", np.int64)])
        pairs = pairs[np.argsort(pairs["pair"])]
        return np.append(pairs["pair"], np.iinfo(np.int64).max), np.append(pairs["rank"], -1)

    @functools.cached_property
    def vocabulary(self) -> pa.Array:
        """The bytes of each id."""
        return pa.array(map({rank: token for token, rank in self.ranks.items()}.get, range(self.size)), pa.binary())

    def __missing__(self, match: str) -> bytes:
        ids = self.older.get(match)
        if ids is None:
            ids = self.merge(match.encode("utf-8"))
        if len(match) <= _CACHED_LENGTH:
            if len(self) >= self.cached:
                self.older = dict(self)
                self.clear()
            self[match] = ids
        return ids

    def merge(self, data: bytes) -> bytes:
        """Packed ids of one match.

        ``buckets`` holds the positions waiting under each rank, ``bits`` marks
        the ranks in use (256 to a word) and ``summary`` the words in use.  An
        entry is stale when the pair at its position has changed since.
        """
        packed = self.packed
        if data in packed:
            return packed[data]
        size, rank_of = len(data), self.ranks.get
        after = [*range(1, size + 1), size, size]  # where the part that starts here ends
        before = [*range(-1, size)]
        waiting = [None] * (size + 1)  # the rank under which the pair that starts here waits
        buckets, bits, summary = {}, {}, 0
        changed = range(size - 1)
        while True:
            for i in changed:
                rank = waiting[i] = rank_of(data[i:after[after[i]]])
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    word = rank >> 8
                    bits[word] = bits.get(word, 0) | 1 << (rank & 255)
                    summary |= 1 << word
            while summary:
                word = (summary & -summary).bit_length() - 1
                marked = bits[word]
                rank = (word << 8) + (marked & -marked).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    bits[word] = marked & (marked - 1)
                    if not bits[word]:
                        summary &= summary - 1
                if waiting[i] == rank:
                    break
            else:
                break
            middle = after[i]
            end = after[i] = after[middle]
            waiting[middle] = waiting[i] = None
            before[end] = i
            changed = ([before[i]] if i else []) + ([i] if end < size else [])
        parts, i = [], 0
        while i < size:
            parts.append(packed[data[i:after[i]]])
            i = after[i]
        return b"".join(parts)

    def _pair_ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens, -1 where they do not join or one is missing."""
        pairs = first * self.size + second
        known, ranks = self.joins
        places = np.searchsorted(known, pairs)
        return np.where((known[places] == pairs) & (second >= 0), ranks[places], -1)

    def merge_together(self, matches: list[bytes]) -> list[bytes]:
        """Packed ids of many short matches, merged through one queue.

        As in ``merge``, the lowest rank in use comes next, but its bucket
        holds positions in all matches.  Each match gives its leftmost one and
        leaves the others for the next turn, so its own order is kept.
        """
        if not matches:
            return []
        owner = np.repeat(np.arange(len(matches), dtype=np.int32), [len(m) for m in matches])
        none = len(owner)  # stands for the part before the first and after the last of a match
        token = np.append(self.byte_ids[np.frombuffer(b"".join(matches), dtype=np.uint8)], -1)
        same = owner[1:] == owner[:-1]
        after, before = np.full(none + 1, none, dtype=np.int32), np.full(none + 1, none, dtype=np.int32)
        after[:none - 1][same] = np.flatnonzero(same) + 1
        before[1:none][same] = np.flatnonzero(same)
        waiting = self._pair_ranks(token, token[after])
        waiting[none] = -1
        alive = np.ones(none, dtype=bool)
        buckets, bits, summary = {}, {}, 0
        changed = np.flatnonzero(waiting >= 0)
        while True:
            if len(changed):
                ranks = waiting[changed]
                order = np.argsort(ranks, kind="stable")
                ranks, changed = ranks[order], changed[order]
                edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
                for rank, start, stop in zip(ranks[edges[:-1]].tolist(), edges[:-1], edges[1:]):
                    if rank in buckets:
                        buckets[rank].append(changed[start:stop])
                    else:
                        buckets[rank] = [changed[start:stop]]
                        bits[rank >> 8] = bits.get(rank >> 8, 0) | 1 << (rank & 255)
                        summary |= 1 << (rank >> 8)
            if not summary:
                break
            word = (summary & -summary).bit_length() - 1
            rank = (word << 8) + (bits[word] & -bits[word]).bit_length() - 1
            bits[word] &= bits[word] - 1
            if not bits[word]:
                summary &= summary - 1
            bucket = buckets.pop(rank)
            at = bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))
            at = at[waiting[at] == rank]
            first = np.ones(len(at), dtype=bool)
            first[1:] = owner[at[1:]] != owner[at[:-1]]
            later, at = at[~first], at[first]
            middle = after[at]
            end = after[middle]
            after[at], before[end], token[at] = end, at, rank
            alive[middle], waiting[middle] = False, -1
            left = before[at]
            left = left[left != none]
            waiting[at] = self._pair_ranks(token[at], token[end])
            waiting[left] = self._pair_ranks(token[left], token[after[left]])
            changed = np.concatenate([at, left, later])
            changed = changed[waiting[changed] >= 0]
        packed = token[:none][alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner[alive], minlength=len(matches)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text; matches that are new to the cache are encoded together."""
        out, at = [], 0
        while at < len(texts):
            lists, size = [], 0
            while at + len(lists) < len(texts) and size < _TOGETHER:
                text = texts[at + len(lists)].as_py() or ""
                size += len(text)
                lists.append(self.split.findall(text) if len(text) <= _LONG_TEXT else None)
            new = set().union(*filter(None, lists)).difference(self, self.older)
            short = [(match, data) for match in new if len(data := match.encode("utf-8")) <= _CACHED_LENGTH]
            found = dict(zip([match for match, _ in short], self.merge_together([data for _, data in short])))
            if len(self) + len(found) > self.cached:
                self.older = dict(self)
                self.clear()
            self.update(found)
            out += [self.encode(texts[at + i].as_py()) if matches is None else b"".join(map(self.__getitem__, matches))
                    for i, matches in enumerate(lists)]
            at += len(lists)
        return out

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(text) <= _LONG_TEXT:
            matches = self.split.findall(text)
        else:
            matches = (m.group() for m in self.split.finditer(text))
        return b"".join(map(self.__getitem__, matches))

    def decode_all(self, packed: pa.Array) -> pa.Array:
        """The bytes of each text from its packed ids, taken from the vocabulary some megabytes at a time."""
        parts, (data, offsets), at = [], text_bytes(packed), 0
        while at < len(packed):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _TOGETHER, side="right")) - 1)
            ids = np.frombuffer(data[offsets[at]:offsets[end]].tobytes(), dtype="<u4")
            tokens = self.vocabulary.take(pa.array(ids))
            if tokens.null_count:
                raise ValueError("an id is not in the vocabulary")
            joined, places = text_bytes(tokens)
            edges = places[(offsets[at:end + 1] - offsets[at]) // 4]
            parts.append(pa.array([joined[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()))
            at = end
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def _encode_batches(batches: Iterator[pa.RecordBatch], encoder: Encoder, text: str, ids: str,
                    names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, end in slice_edges(batch[text], _FEW_TOGETHER):
            part = batch.slice(at, end - at)
            encoded = pa.array(encoder.encode_all(part[text]), type=pa.binary())
            yield pa.RecordBatch.from_arrays([encoded if name == ids else part[name] for name in names], names)


class Tokenizer:
    """Column functions that encode and decode with one vocabulary.

    The vocabulary has a fixed size (tens of thousands of tokens), so it is
    broadcast; each Python worker builds its encoder once and keeps it.
    """

    _built: dict[tuple, Encoder] = {}

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN, cached: int = _CACHED):
        self.shared = spark.sparkContext.broadcast(read_ranks(path))
        self.key = (os.path.abspath(path), pattern, cached, self.shared._jbroadcast.id())
        self.pattern, self.cached = pattern, cached

    def _encoder(self):
        shared, key, pattern, cached = self.shared, self.key, self.pattern, self.cached

        def encoder() -> Encoder:
            if key not in Tokenizer._built:
                Tokenizer._built.clear()
                Tokenizer._built[key] = Encoder(shared.value, pattern, cached)
            return Tokenizer._built[key]

        return encoder

    def encode_rows(self, rows: DataFrame, text: str, ids: str) -> DataFrame:
        """``rows`` with the packed token ids of ``text`` in ``ids``.

        Rows are passed on some megabytes of texts at a time, so a task never
        holds the ids of a whole batch.
        """
        encoder = self._encoder()
        schema = rows.withColumn(ids, F.lit(b"")).schema
        names = schema.names
        return rows.mapInArrow(lambda batches: _encode_batches(batches, encoder(), text, ids, names), schema)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for; an id outside the vocabulary is an error."""
        encoder = self._encoder()

        @F.arrow_udf("binary")
        def decode_ids(packed: pa.Array) -> pa.Array:
            return encoder().decode_all(packed)

        return decode_ids.asNondeterministic()(ids)

    def round_trip(self, text: Column) -> Column:
        """Packed ids of each whole text and the bytes they decode to, by one worker instead of one for each way."""
        encoder = self._encoder()

        @F.arrow_udf("struct<ids: binary, decoded: binary>")
        @in_slices
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = pa.array(encoder().encode_all(texts), type=pa.binary())
            return pa.StructArray.from_arrays([ids, encoder().decode_all(ids)], ["ids", "decoded"])

        return encode_and_decode.asNondeterministic()(text)


@F.arrow_udf(ArrayType(IntegerType()))
def unpack_ids(packed: pa.Array) -> pa.Array:
    """Packed token ids as an array of integers."""
    return pa.array([None if ids.as_py() is None else list(memoryview(ids.as_py()).cast("I")) for ids in packed],
                    type=pa.list_(pa.int32()))


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with its other columns unchanged and the packed token ids of ``text`` in ``ids``.

    A null or empty text has empty ids.  A column already called ``ids`` is
    replaced, as ``withColumn`` does.
    """
    return Tokenizer(docs.sparkSession, vocabulary, cached=_FEW_CACHED).encode_rows(docs, text, ids)


def document_token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    ``vocabulary`` is a rank file; by default the 50k byte-level vocabulary in
    the folder that the environment variable TOKENIZER_DIR names.  The digests
    show whether two corpora tokenise alike without storing their tokens.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer(spark, vocabulary)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    both = docs.select("doc_id", tokenizer.round_trip(F.col("text")).alias("both")).select("doc_id", "both.*")
    return both.select("doc_id", F.expr("cast(length(ids) / 4 as bigint)").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
