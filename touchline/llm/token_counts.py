"""Token counts of documents without storing tokens or shuffling words.

A text is cut into pre-tokens, runs of spaces with what follows them, which a
SentencePiece byte-pair model encodes independently of each other.  How many
tokens a pre-token has is looked up in two tiers where the text is read:

1. a small table of frequent pre-tokens, made once for the corpus and
   broadcast (a few megabytes, whatever the size of the corpus);
2. a cache in each Python worker, which encodes what it does not hold.

The table only saves work.  Counts do not depend on what it holds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.spans import SHORT, span_hashes
from touchline.llm.words import in_slices, text_bytes

SPACE_MARK = "▁"

# Slots of the broadcast table (9 bytes each); every slot holds one pre-token.
TABLE_BITS = 17
# Pre-tokens that a task reports as frequent, and distinct ones it counts at a time.
_REPORTED, _COUNTED = 4_000, 200_000
# Pre-tokens whose number of tokens a worker remembers.
_REMEMBERED = 400_000


def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """A SentencePiece model that encodes pre-tokens independently; others are refused.

    That holds if no piece goes on after a space that follows another
    character, and if texts are encoded as they are, after one added space.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    probe = "  a ﬁ½  Å"
    if (any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
            or "".join(model.encode(probe, out_type=str)) != f" {probe}".replace(" ", SPACE_MARK)):
        raise ValueError(f"{path} does not encode the words of a text independently")
    return model


def pre_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, bounds)``: pre-token i is ``data[starts[i]:ends[i]]``, text j has those in ``bounds[j:j + 2]``.

    The space that encoding puts before a text is left out, and so is the
    first space of every other pre-token, so equal ranges have equal tokens.
    """
    if pc.any(pc.match_substring(texts, SPACE_MARK.encode())).as_py():
        texts = pc.replace_substring(texts, SPACE_MARK.encode(), b" ")
    data, offsets = text_bytes(texts)
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    opens = offsets[:-1][np.diff(offsets) > 0]
    begins[opens] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    bounds = np.searchsorted(starts, offsets)
    inner = np.ones(len(starts), dtype=np.int64)
    inner[np.searchsorted(starts, opens)] = 0
    return data, starts + inner, ends, bounds


def frequent_pre_tokens(texts: DataFrame, text: str, wanted: int) -> list[bytes]:
    """The ``wanted`` pre-tokens that tasks most often report as frequent.

    Each task counts what it reads and reports a fixed number of pre-tokens,
    so what is shuffled does not depend on how many words there are.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}

        @in_slices
        def count(values: pa.Array) -> pa.Array:
            data, starts, ends, _ = pre_tokens(values)
            _, first, sizes = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
            for i in np.flatnonzero((sizes > 1) & (ends[first] - starts[first] <= SHORT)):
                word = data[starts[first[i]]:ends[first[i]]].tobytes()
                counts[word] = counts.get(word, 0) + int(sizes[i])
            return values.slice(0, 0)

        for batch in batches:
            count(batch.column(0))
            if len(counts) > _COUNTED:
                counts = dict(sorted(counts.items(), key=lambda item: -item[1])[:_COUNTED // 2])
        best = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:_REPORTED]
        yield pa.record_batch({"word": pa.array([w for w, _ in best], pa.binary()),
                               "n": pa.array([n for _, n in best], pa.int64())})

    reported = texts.select(F.col(text).cast("binary")).mapInArrow(report, "word binary, n long")
    best = reported.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(wanted)
    return best.toArrow()["word"].to_pylist()


class LengthTable:
    """Token counts of frequent pre-tokens in a hash table with one entry a slot; 0 for all others."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, bits: int = TABLE_BITS):
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.lengths = np.zeros(1 << bits, dtype=np.uint8)
        # Written in reverse, so that the first of two in a slot stays.
        slots = (hashes >> self.shift)[::-1]
        self.keys[slots], self.lengths[slots] = hashes[::-1], lengths[::-1]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> self.shift
        return np.where(self.keys[slots] == hashes, self.lengths[slots], 0).astype(np.int64)


class LengthCache:
    """Token counts by pre-token, encoding those that it does not hold."""

    def __init__(self, path: str):
        self.model = load_model(path)
        self.known: dict[bytes, int] = {}

    def lengths(self, words: list[bytes]) -> list[int]:
        new = [word for word in words if word not in self.known]
        encoded = self.model.encode([word.decode("utf-8", "replace") for word in new], num_threads=1)
        # Nothing is left of a single space, which is a token of its own.
        found = {word: len(ids) if word else 1 for word, ids in zip(new, encoded)}
        out = [found[word] if word in found else self.known[word] for word in words]
        if len(self.known) + len(found) > _REMEMBERED:
            self.known = {}
        self.known.update((word, size) for word, size in found.items() if len(word) <= SHORT)
        return out


_caches: dict[str, LengthCache] = {}


def _cache(path: str) -> LengthCache:
    if path not in _caches:
        _caches[path] = LengthCache(path)
    return _caches[path]


def make_table(words: list[bytes], path: str) -> LengthTable:
    """The broadcast table of ``words``, of which earlier ones have precedence."""
    lengths = np.array(LengthCache(path).lengths(words), dtype=np.int64)
    ends = np.cumsum([len(word) for word in words], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if words else ends
    hashes = span_hashes(np.frombuffer(b"".join(words), dtype=np.uint8), starts, ends)
    short = lengths < 256
    return LengthTable(hashes[short], lengths[short])


def with_token_counts(docs: DataFrame, model: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens that the SentencePiece file ``model`` gives each whole ``text``.

    Begin and end tokens are not counted; strings that look like special
    tokens are ordinary text.  Null and empty texts have no tokens.  All
    workers must be able to read ``model``.  A column already called
    ``tokens`` is replaced, as ``withColumn`` does.  Two pre-tokens are taken
    for one another with a probability of about (distinct pre-tokens x
    table slots) / 2^64.
    """
    table = make_table(frequent_pre_tokens(docs, text, 1 << TABLE_BITS - 1), model)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("long")
    @in_slices
    def count(texts: pa.Array) -> pa.Array:
        data, starts, ends, bounds = pre_tokens(texts)
        hashes = span_hashes(data, starts, ends)
        lengths = shared.value.find(hashes)
        missed = np.flatnonzero(lengths == 0)
        _, first, same = np.unique(hashes[missed], return_index=True, return_inverse=True)
        words = [data[a:b].tobytes() for a, b in zip(starts[missed[first]], ends[missed[first]])]
        if words:
            lengths[missed] = np.array(_cache(model).lengths(words))[same]
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(lengths)])[bounds]))

    return docs.withColumn(tokens, count.asNondeterministic()(F.col(text).cast("binary")))


def document_token_counts(spark: SparkSession, root: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context window of ``limit`` tokens.

    ``model`` is a SentencePiece file; by default the 32k vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, model)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
