"""How the tokens of two tokenizers correspond, document by document.

Tokens are byte ranges of the same text.  All tokens of both tokenizers are
sorted by their start; where a token starts at or after the furthest end so
far, both tokenizers have a boundary, and a new group begins.  Within a group,
tokens whose ranges overlap are linked.

How many documents hold a link is looked up in two tiers.  The most frequent
links are broadcast as a table of fixed size, so most lookups happen where the
documents are.  Only the rare rest is shuffled, and no rare link is a hot key.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.columns import free_name
from touchline.llm.words import text_bytes
from touchline.session import checkpoint_root, ensure_checkpoint_dir

# Links in the broadcast table (24 bytes each).
FREQUENT = 1 << 18
# Bytes of text encoded at a time; a text is never cut.
_SLICE = 1 << 20


class Vocabulary:
    """A tokenizer's ``encode(text) -> ids`` with the bytes of each token, which join to a space and the text."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: dict[int, bytes]):
        self.encode = encode
        self.size = max(tokens) + 1
        self.tokens = pa.array([tokens.get(i, b"") for i in range(self.size)], pa.binary())
        self.lengths = np.diff(text_bytes(self.tokens)[1])
        # A token's number as it is written before a comma, a bar or a semicolon.
        self.numbers = pa.array([f"{i}{mark}".encode() for i in range(self.size) for mark in ",|;"], pa.binary())


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE file in JSON; strings of special tokens are plain text."""
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Bytes that are not printable in Latin-1 are written as the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    tokens = {i: bytes(byte[c] for c in token) for token, i in tokenizer.get_vocab().items()}
    return Vocabulary(lambda text: tokenizer.encode(f" {text}", add_special_tokens=False).ids, tokens)


def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece file, which puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        tokens[i] = bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()
    return Vocabulary(lambda text: model.encode(text, num_threads=1), tokens)


def load_vocabulary(path: str) -> Vocabulary:
    return byte_level_vocabulary(path) if path.endswith(".json") else piece_vocabulary(path)


_loaded: dict[str, Vocabulary] = {}


def _vocabulary(path: str) -> Vocabulary:
    if path not in _loaded:
        _loaded[path] = load_vocabulary(path)
    return _loaded[path]


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, groups)``: the intervals by start, and the number of the group that each in that order belongs to."""
    order = np.lexsort((sides, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), dtype=np.int64)
    np.cumsum(starts[order][1:] >= reached[:-1], out=groups[1:])
    return order, groups


def overlapping_pairs(starts: list[np.ndarray], ends: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all intervals of the first and second sequence that overlap; each sequence has no gaps or overlaps."""
    first = np.searchsorted(ends[1], starts[0], side="right")
    counts = np.searchsorted(starts[1], ends[0], side="left") - first
    a = np.repeat(np.arange(len(first)), counts)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(counts) + counts, counts)


def align_texts(texts: list[str], vocabularies: tuple[Vocabulary, Vocabulary]) -> list[dict]:
    """Token, group and link counts of each text, the digest of its groups, and its distinct links with their counts."""
    wanted = [f" {text}".encode() for text in texts]
    encoded, bounds, good = [], [], np.array([len(text) > 0 for text in texts], dtype=bool)
    for vocabulary in vocabularies:
        lists = [vocabulary.encode(text) for text in texts]
        encoded.append(np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=sum(map(len, lists))))
        bounds.append(np.concatenate([[0], np.cumsum([len(ids) for ids in lists], dtype=np.int64)]))
        data, offsets = text_bytes(vocabulary.tokens.take(pa.array(encoded[-1])))
        places = offsets[bounds[-1]]
        good &= np.array([data[a:b].tobytes() == text for a, b, text in zip(places[:-1], places[1:], wanted)], dtype=bool)
    owners = [np.repeat(np.arange(len(texts)), np.diff(b)) for b in bounds]
    ids = [e[good[o]] for e, o in zip(encoded, owners)]
    owners = [o[good[o]] for o in owners]
    counts = [np.bincount(o, minlength=len(texts)) for o in owners]

    # Both tokenizers cover the same bytes of each text that is left, so positions run on from text to text.
    ends = [np.cumsum(v.lengths[i], dtype=np.int64) for v, i in zip(vocabularies, ids)]
    starts = [np.concatenate([[0], e[:-1]]).astype(np.int64) if len(e) else e for e in ends]
    sides = np.repeat([0, 1], [len(i) for i in ids])
    order, groups = coalesce_intervals(np.concatenate(starts), np.concatenate(ends), sides)
    grouped = np.lexsort((sides[order], groups))
    order, groups = order[grouped], groups[grouped]
    marks = np.full(len(order), 2)
    marks[:-1] = np.where(groups[1:] != groups[:-1], 2, sides[order][1:] != sides[order][:-1])
    numbers = pa.concat_arrays([v.numbers for v in vocabularies])
    written, offsets = text_bytes(numbers.take(pa.array(
        3 * (np.concatenate(ids) + sides * vocabularies[0].size)[order] + marks)))
    places = offsets[np.concatenate([[0], np.cumsum(counts[0] + counts[1])])]
    n_groups = np.bincount(np.concatenate(owners)[order][marks == 2], minlength=len(texts))

    a, b = overlapping_pairs(starts, ends)
    n_links = np.bincount(owners[0][a], minlength=len(texts))
    span = vocabularies[0].size * vocabularies[1].size
    links, times = np.unique(owners[0][a] * span + ids[0][a] * vocabularies[1].size + ids[1][b], return_counts=True)
    held = np.searchsorted(links, np.arange(len(texts) + 1) * span)
    links, times = links % span, times.astype(np.int32)
    return [{"n_a": counts[0][i], "n_b": counts[1][i], "n_groups": n_groups[i], "n_links": n_links[i],
             "groups_sha256": sha256(written[places[i]:places[i + 1] - 1].tobytes()).hexdigest() if counts[0][i] else "",
             "links": links[held[i]:held[i + 1]].tobytes(), "times": times[held[i]:held[i + 1]].tobytes()}
            for i in range(len(texts))]


_ALIGNED = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups_sha256", pa.string()), ("links", pa.binary()), ("times", pa.binary())])


def _align(first: str, second: str):
    @F.arrow_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, times binary")
    def align(texts: pa.Array) -> pa.Array:
        vocabularies, parts, waiting, size = (_vocabulary(first), _vocabulary(second)), [], [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size >= _SLICE:
                parts.append(pa.array(align_texts(waiting, vocabularies), _ALIGNED))
                waiting, size = [], 0
        parts.append(pa.array(align_texts(waiting, vocabularies), _ALIGNED))
        return pa.concat_arrays(parts)

    return align.asNondeterministic()


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(link, n): how many rows of some megabytes hold each link."""
    for batch in batches:
        data, _ = text_bytes(batch.column(0))
        links = data.view(np.int64)
        for at in range(0, len(links), _SLICE):
            found, n = np.unique(links[at:at + _SLICE], return_counts=True)
            yield pa.record_batch({"link": pa.array(found), "n": pa.array(n)})


def _look_up(table: tuple[np.ndarray, np.ndarray, np.ndarray], links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = np.minimum(np.searchsorted(table[0], links), max(len(table[0]) - 1, 0))
    return (table[0][places] == links if len(table[0]) else np.zeros(len(links), dtype=bool)), places


def _sum_frequent(shared):
    @F.arrow_udf("n_best long, count_sum long")
    def sums(links: pa.Array, times: pa.Array) -> pa.Array:
        """Sums over the links of each row that the broadcast table holds."""
        data, offsets = text_bytes(links)
        known, places = _look_up(shared.value, data.view(np.int64))
        weights = np.where(known, text_bytes(times)[0].view(np.int32), 0).astype(np.int64)
        out = []
        for values in (shared.value[2], shared.value[1]):
            found = values[places] * weights if len(values) else weights
            out.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(found)])[offsets // 8])))
        return pa.StructArray.from_arrays(out, ["n_best", "count_sum"])

    return sums.asNondeterministic()


def _rare_links(shared):
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(row, link, times) of the links that the broadcast table does not hold."""
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            links = data.view(np.int64)
            left = np.flatnonzero(~_look_up(shared.value, links)[0])
            rows = np.repeat(batch.column(0).to_numpy(), np.diff(offsets) // 8)
            yield pa.record_batch({"row": pa.array(rows[left]), "link": pa.array(links[left]),
                                   "times": pa.array(text_bytes(batch.column(2))[0].view(np.int32)[left])})

    return rare


def align_documents(docs: DataFrame, first: str, second: str, text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """The columns of ``docs`` but ``text``, and how the tokens of two vocabulary files correspond.

    The column ``alignment`` is a struct with the tokens of each (``n_a``,
    ``n_b``), the groups between common boundaries (``n_groups``, and
    ``groups_sha256``, the digest of ``a1,a2|b1;a3|b2,b3``), the links between
    overlapping tokens (``n_links``), how many of them are in as many
    documents as the most common link of their first token (``n_best``), and
    the sum over links of the documents that hold them (``count_sum``).

    Null and empty texts have no tokens, nor have texts that either tokenizer
    changes.  Repeated rows count as documents of their own.  A column
    already called ``alignment`` is replaced.  The links of each row are
    written below the checkpoint folder.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spark, row = docs.sparkSession, free_name(docs, "row")
    docs = docs.withColumn("alignment", _align(first, second)(F.col(text))).withColumn(row, F.monotonically_increasing_id())
    path = f"{checkpoint_root(spark)}/token-alignment/{uuid.uuid4()}"
    docs.drop(text).write.option("compression", "zstd").parquet(path)
    docs = spark.read.parquet(path)

    counts = (docs.select("alignment.links").mapInArrow(_count_links, "link long, n long").groupBy("link")
              .agg(F.sum("n").alias("n")).withColumn("a", F.expr(f"link div {_vocabulary(second).size}")).checkpoint())
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # one row for each token of a vocabulary
    counts = counts.join(F.broadcast(most), "a").select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    top = counts.orderBy(F.desc("n"), "link").limit(frequent).toArrow().sort_by("link")
    shared = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("link", "n", "best")))

    rare = docs.select(row, "alignment.links", "alignment.times").mapInArrow(_rare_links(shared), "row long, link long, times int")
    rare = (rare.join(counts, "link").groupBy(F.col("row").alias("_row"))
            .agg(F.sum(F.col("times") * F.col("best")).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum")))
    summed = docs.withColumn("alignment", F.col("alignment").withField("sums", _sum_frequent(shared)("alignment.links", "alignment.times")))
    total = lambda name, more: F.col(f"alignment.sums.{name}") + F.coalesce(more, F.lit(0))
    return (summed.join(rare, F.col(row) == F.col("_row"), "left")
            .withColumn("alignment", F.col("alignment").dropFields("links", "times", "sums")
                        .withField("n_best", total("n_best", "_best")).withField("count_sum", total("count_sum", "_sum")))
            .drop(row, "_row", "_best", "_sum"))


def document_alignment(spark: SparkSession, root: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How well the tokens of a byte-level and a SentencePiece vocabulary correspond in each document.

    By default the two BPE vocabularies in the folder that the environment variable TOKENIZER_DIR names.
    """
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return align_documents(docs, first, second).select(
        "doc_id", *[f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")])
