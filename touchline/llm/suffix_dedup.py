"""Removing byte strings of 400 or more that occur more than once in a corpus.

A suffix array of all texts would be hundreds of times their size to sort on
many machines, so only a sparse set of suffixes is sorted, chosen by content:

1. In every 400-byte window the 48-byte string with the lowest hash is its
   anchor.  Equal windows have equal anchors at equal distances, and there
   are only a few anchors per 400 bytes.
2. An anchor's context is what all its windows cover.  A context that occurs
   twice is repeated as a whole.  Anchors that occur once are done with.
3. What is left are anchors with different contexts: the edges of repeats.
   Their suffixes, to the right and (reversed) to the left, are sorted by
   deep-shallow sorting: multikey quicksort to a shallow depth, then blind
   tries.  Common prefixes of neighbours tell how far each match reaches.
4. An anchor with very many different contexts (the edge of a passage that
   thousands of texts quote) would be too much for one task.  There contexts
   are cut into pieces, and pieces that may still hold a repeat are cut again.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.words import mix, prefix_hashes, text_bytes
from touchline.session import ensure_checkpoint_dir

LENGTH = 400
GRAM = 48
SHALLOW = 64
MANY_CONTEXTS = 256
CONTEXTS_PER_TASK = 20_000
# Windows in a piece of a context, from the first cut to the last.
PIECES = (49, 7, 1)
_SEGMENT = 1 << 18


def find_anchors(texts: pa.Array, length: int = LENGTH) -> dict[str, np.ndarray]:
    """The anchors of all windows: owner (text), key, context, at, and the first and last window start, in bytes."""
    data, offsets = text_bytes(texts)
    # No window starts in the last bytes of a text, as it would leave the text.
    closed, ends, width, found = np.maximum(offsets[:-1], offsets[1:] - length + 1), offsets[1:], length - GRAM + 1, []
    for begin in range(0, len(data) - length + 1, _SEGMENT):
        part = data[begin:begin + _SEGMENT + length - 1]
        windows = len(part) - length + 1
        texts_here = slice(np.searchsorted(ends, begin, side="right"), np.searchsorted(closed, begin + windows))
        outside = np.zeros(windows + 1, dtype=np.int32)
        np.add.at(outside, np.clip(closed[texts_here] - begin, 0, windows), 1)
        np.add.at(outside, np.clip(ends[texts_here] - begin, 0, windows), -1)
        starts = np.flatnonzero(np.cumsum(outside[:-1]) == 0)
        if not len(starts):
            continue
        sums, down = prefix_hashes(part)
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(part) - GRAM + 1])
        # The hash above, the place below: the minimum is the leftmost of the lowest.
        lowest, span = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64), 1
        while span * 2 <= width:
            lowest, span = np.minimum(lowest[:-span], lowest[span:]), span * 2
        lowest = np.minimum(lowest[:windows], lowest[width - span:width - span + windows])
        places = (lowest[starts] & np.uint64(0xFFFFFF)).astype(np.int64)
        new = np.ones(len(starts) + 1, dtype=bool)
        new[1:-1] = (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)
        first, last, at = starts[new[:-1]], starts[new[1:]], places[new[:-1]]
        context = mix((sums[last + length] - sums[first]) * down[first])
        context = mix(context + ((at - first) << 20 | (last - first)).astype(np.uint64))
        found.append((grams[at], context, at + begin, first + begin, last + begin))
    key, context, at, first, last = map(np.concatenate, zip(*found)) if found else [np.empty(0, dtype=np.int64)] * 5
    owner = np.searchsorted(offsets, first, side="right") - 1
    return {"owner": owner, "key": key.view(np.int64), "context": context.view(np.int64), "at": at - offsets[owner],
            "first": first - offsets[owner], "last": last - offsets[owner]}


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    return size - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes], members: list[int]) -> list[int]:
    """Sort strings with long common prefixes: each is compared in full with only one other.

    Inner nodes are [depth, children by next byte]; -1 stands for the end.
    """
    byte = lambda s, depth: s[depth] if depth < len(s) else -1
    root = [members[0]]  # a leaf lists equal strings
    for i in members[1:]:
        text, node = strings[i], root
        while isinstance(node[-1], dict):
            node = node[1].get(byte(text, node[0])) or next(iter(node[1].values()))
        other = strings[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(i)
            continue
        parent, branch, node = None, None, root
        while isinstance(node[-1], dict) and node[0] < depth:
            parent, branch = node, byte(text, node[0])
            node = node[1][branch]
        if isinstance(node[-1], dict) and node[0] == depth:
            node[1][byte(text, depth)] = [i]
            continue
        split = [depth, {byte(other, depth): node, byte(text, depth): [i]}]
        if parent is None:
            root = split
        else:
            parent[1][branch] = split
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node[-1], dict):
            stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
        else:
            order.extend(node)
    return order


def deep_shallow_order(strings: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Indices of ``strings`` in sorted order."""
    order, stack = [], [(list(range(len(strings))), 0)]
    while stack:
        members, depth = stack.pop()
        if len(members) < 2:
            order.extend(members)
        elif depth >= shallow:
            order.extend(blind_trie_order(strings, members))
        else:
            piece = {i: strings[i][depth:depth + 8] for i in members}
            pivot = piece[members[len(members) // 2]]
            same = [i for i in members if piece[i] == pivot]
            # A string that ends here equals all others with this piece.
            stack.append(([i for i in members if piece[i] > pivot], depth))
            stack.append((same, depth + 8 if len(pivot) == 8 else shallow))
            stack.append(([i for i in members if piece[i] < pivot], depth))
    return order


def shared_lengths(strings: list[bytes]) -> np.ndarray:
    """Common prefix lengths of all pairs, from the sorted order and its neighbours; 0 on the diagonal."""
    order = deep_shallow_order(strings)
    out = np.zeros((len(strings),) * 2, dtype=np.int64)
    steps = np.array([common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])])
    for i in range(len(order) - 1):
        out[order[i], order[i + 1:]] = out[order[i + 1:], order[i]] = np.minimum.accumulate(steps[i:])
    return out


_EDGE = "key long, row long, at long, first long, last long, n long, contexts long, content binary"
_SPAN = "row long, begin long, end long"
# An anchor's first window start, own place and last window start, packed in one number as lengths are up to 1000.
_PLACE = ("shiftright(place, 20)", "shiftright(place, 20) + (shiftright(place, 10) & 1023)",
          "shiftright(place, 20) + (place & 1023)")


def _match_edges(length: int):
    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        keys, rows, at, first, n = (table[c].to_numpy() for c in ("key", "row", "at", "first", "n"))
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        spans = []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if end - begin < 2:
                continue
            content = table["content"][begin:end].to_pylist()
            middle = (at - first)[begin:end]
            right = shared_lengths([c[m:] for c, m in zip(content, middle)])
            left = shared_lengths([c[:m][::-1] for c, m in zip(content, middle)])
            enough = left + right >= length
            for k in np.flatnonzero(enough.any(axis=1) & (n[begin:end] == 1)):
                place = at[begin + k]
                spans.append((rows[begin + k], place - left[k][enough[k]].max(), place + right[k][enough[k]].max()))
        columns = zip(*spans) if spans else [[]] * 3
        return pa.table([pa.array(np.array(c, dtype=np.int64)) for c in columns], names=["row", "begin", "end"])

    return match


def _pieces(length: int, reach: int):
    """Cut contexts into pieces of windows that start ``reach`` neighbouring distances before the anchor.

    ``core`` is a hash of the bytes that all windows of a piece share, so only
    pieces with equal cores can hold equal windows; ``whole`` is a hash of all
    that the piece covers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, at, first, last, n, content in zip(*(batch[c].to_pylist() for c in ("row", "at", "first", "last", "n", "content"))):
                sums, down = prefix_hashes(np.frombuffer(content, dtype=np.uint8))
                block = np.arange((at - last) // reach, (at - first) // reach + 1)
                near, far = np.maximum(at - last, block * reach), np.minimum(at - first, block * reach + reach - 1)
                begin, end, core = at - far - first, at - near - first + length, at - first - block * reach
                cores = mix((sums[core - reach + 1 + length] - sums[core]) * down[core]) + block.astype(np.uint64)
                wholes = mix((sums[end] - sums[begin]) * down[begin]) + (near << 20 | far).astype(np.uint64)
                held = [content[i:j] for i, j in zip(begin, end)] if reach > 1 else [b""] * len(block)
                same = lambda value: np.full(len(block), value)
                parts.append(pa.record_batch([pa.array(c) for c in (
                    same(row), same(at), begin + first, end - length + first, same(n), mix(cores).view(np.int64),
                    mix(wholes).view(np.int64))] + [pa.array(held, pa.binary())],
                    ["row", "at", "first", "last", "n", "core", "whole", "content"]))
            if parts:
                yield from pa.Table.from_batches(parts).combine_chunks().to_batches()

    return cut


def _narrow_down(edges: DataFrame, length: int) -> DataFrame:
    """Repeated windows of contexts at anchors that have too many of them to be compared in one task.

    Contexts are cut into ever smaller pieces.  A piece that occurs twice is
    repeated as a whole, one whose core occurs once is done with, and the rest
    is cut again, down to single windows.
    """
    spans = []
    for reach in PIECES:
        pieces = edges.mapInArrow(_pieces(length, reach), "row long, at long, first long, last long, n long, core long, "
                                                          "whole long, content binary")
        found = (pieces.groupBy("core", "whole").agg(
            F.sum("n").alias("n"), F.min(F.struct("row", "at", "first", "last", "content")).alias("one")).checkpoint())
        again = pieces.where("n = 1").join(found.where("n > 1").select("core", "whole"), ["core", "whole"])
        spans.append(again.select("row", F.col("first").alias("begin"), (F.col("last") + length).alias("end")))
        open_cores = (found.groupBy("core").agg(F.count(F.lit(1)).alias("pieces"), F.min("n").alias("least"))
                      .where("pieces > 1 AND least = 1").select("core"))
        edges = found.join(open_cores, "core").select("one.*", "n")
    return functools.reduce(DataFrame.union, spans)


def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, spans):
        data, own, kept, at, runs = text.as_py() or b"", sorted((s["begin"], s["end"]) for s in own.as_py() or []), [], 0, 0
        for begin, end in own:
            if begin > at or not runs:
                kept.append(data[at:begin])
                runs += 1
            at = max(at, end)
        kept.append(data[at:])
        kept = b"".join(kept)
        rows.append({"kept": kept, "n_removed": len(data) - len(kept), "n_spans": runs})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, text, kept, n_removed, n_spans): the bytes of each text without all repeated strings.

    A byte goes if any ``length``-byte string over it also starts anywhere
    else, in the same text or another; the first copy goes as well.  Matches
    never cross texts.  Null texts are empty.  Rows equal in key and text are
    copies of each other.  ``length`` is 96 to 1000.
    """
    if not 2 * GRAM <= length <= 1000:
        raise ValueError("length must be from 96 to 1000")
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.xxhash64(key, text).alias("row"), F.col(key), F.col(text).cast("binary").alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_anchors(batch.column("text"), length)
            rows = batch.column("row").to_numpy()[found["owner"]]
            place = found["first"] << 20 | (found["at"] - found["first"]) << 10 | (found["last"] - found["first"])
            columns = [rows, found["key"], found["context"], place]
            yield pa.record_batch([pa.array(c) for c in columns], ["row", "key", "context", "place"])

    every = docs.select("row", "text").mapInArrow(anchors, "row long, key long, context long, place long")
    # The inverted key makes Spark deal out both sides of the join, so that it can split a key with very many anchors.
    shared = every.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.bitwise_not("key").alias("inverted"))
    linked = every.join(shared, F.bitwise_not("key") == F.col("inverted")).drop("inverted").checkpoint()
    contexts = linked.groupBy("key", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place")).alias("one")).checkpoint()
    repeated = contexts.where("n > 1").select(F.bitwise_not("context").alias("inverted"), F.col("key").alias("_key"))
    whole = linked.join(repeated, (F.bitwise_not("context") == F.col("inverted")) & (F.col("key") == F.col("_key")))
    first, at, last = (F.expr(e) for e in _PLACE)
    spans = whole.select("row", first.alias("begin"), (last + length).alias("end"))

    groups = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("contexts"), F.min("n").alias("least"))
    edges = contexts.join(groups.where("contexts > 1 AND least = 1"), "key").select("key", "one.*", "n", "contexts")
    edges = edges.select("key", "row", at.alias("at"), first.alias("first"), last.alias("last"), "n", "contexts")
    places = edges.groupBy("row").agg(F.collect_list(F.struct("key", "at", "first", "last", "n", "contexts")).alias("edges"))
    cut = F.expr(f"substring(text, cast(edge.first + 1 as int), cast(edge.last - edge.first + {length} as int))")
    edges = (docs.select("row", "text").join(places.hint("shuffle_hash"), "row")
             .select("row", "text", F.explode("edges").alias("edge"))
             .select("edge.key", "row", "edge.at", "edge.first", "edge.last", "edge.n", "edge.contexts", cut.alias("content"))
             .checkpoint())
    tasks = edges.count() // CONTEXTS_PER_TASK + 1
    matched = (edges.where(F.col("contexts") <= MANY_CONTEXTS).groupBy(F.pmod("key", F.lit(tasks)).alias("task"))
               .applyInArrow(_match_edges(length), _SPAN))
    narrowed = _narrow_down(edges.where(F.col("contexts") > MANY_CONTEXTS), length)

    spans = spans.union(matched).union(narrowed).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    remove = F.arrow_udf(_remove, "struct<kept: binary, n_removed: bigint, n_spans: bigint>").asNondeterministic()
    joined = docs.join(spans.hint("shuffle_hash"), "row", "left").withColumn("found", remove("text", "spans"))
    return joined.select(key, F.coalesce("text", F.lit(b"")).alias("text"), "found.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", F.length("text").cast("bigint").alias("n_bytes"), "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
