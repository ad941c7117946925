"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets form one class, so copies cost nothing
   further on.
2. Shingles are dealt into small groups by hash.  Two sets that differ in at
   most a tenth leave some group untouched, so classes that agree in no group
   cannot be similar; those that do are gathered in candidate clusters.
   Every class offers about 32 groups: similar sets agree in none of them
   with a probability below 10^-7 at the threshold, far less above it.
3. In a cluster, each set is a point whose coordinates count its shingles in
   32 hash groups.  An R-tree over the points bounds the overlap of two sets
   by the sum of their coordinate-wise minima; pairs that survive are compared
   exactly.  Pairs already connected are skipped, so a cluster of n similar
   sets needs about n comparisons.
4. Links are joined into components named by their smallest document id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from touchline.llm.columns import free_name
from touchline.llm.components import connected_components
from touchline.llm.marks import with_mark
from touchline.llm.words import hashed_words, in_slices, mix, windows
from touchline.session import ensure_checkpoint_dir

COORDINATES = 32
SIGNATURES = 32
# Shingles compared in one task; larger clusters are split into tiles that meet pairwise.
TILE_SHINGLES = 8_000_000

_SKETCH = StructType([StructField("n_shingles", IntegerType(), False), StructField("class_hash", LongType(), False),
                      StructField("signatures", ArrayType(LongType(), False), False)])


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(values, bounds)``: the sorted distinct shingle hashes of text i are ``values[bounds[i]:bounds[i + 1]]``.

    A text with fewer than ``length`` words has one shingle, the whole
    sequence; a text without words has none.
    """
    hashes, bounds = hashed_words(texts, lower=True)
    values, _, owners = windows(hashes, bounds, length)
    counts = np.diff(bounds)
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if len(short):
            whole = np.full(len(short), size, dtype=np.uint64)
            for k in range(size):
                whole = mix(whole * np.uint64(0xD6E8FEB86659FD93) + hashes[bounds[short] + k])
            values, owners = np.concatenate([values, whole]), np.concatenate([owners, short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[first], np.searchsorted(owners[first], np.arange(len(bounds)))


def _signatures(values: np.ndarray, owners: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of shingle groups, for sets dealt into ``2 ** bits`` groups; returns (owners, signatures).

    With fewer groups than signatures, the shingles are dealt several times.
    """
    found = []
    for deal in range(max(1, SIGNATURES >> bits)):
        groups = (mix(values + np.uint64(deal * 977 + bits)) >> np.uint64(64 - bits)).astype(np.int64)
        used = groups < SIGNATURES
        places = owners[used] * SIGNATURES + groups[used]
        content = mix(values[used] ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        # Sums of 32-bit halves are exact in doubles.
        low = np.bincount(places, (content & np.uint64(0xFFFFFFFF)).astype(float))
        high = np.bincount(places, (content >> np.uint64(32)).astype(float))
        at = np.flatnonzero(low + high)
        label = np.uint64(deal << 16 | bits << 8) + (at % SIGNATURES).astype(np.uint64)
        found.append((at // SIGNATURES, mix(mix(low[at].astype(np.uint64)) + high[at].astype(np.uint64)) ^ mix(label)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _sketch(length: int, percent: int):
    @F.arrow_udf(_SKETCH)
    @in_slices
    def sketch(texts: pa.Array) -> pa.Array:
        values, bounds = shingle_sets(texts, length)
        sizes = np.diff(bounds)
        owners = np.repeat(np.arange(len(sizes)), sizes)
        filled = np.flatnonzero(sizes)
        digests = np.zeros(len(sizes), dtype=np.uint64)
        if len(filled):
            digests[filled] = mix(np.add.reduceat(mix(values), bounds[filled]))
        # Sizes of similar sets lie within a narrow range; both deal their shingles for its middle.
        # Groups hold 0.42 to 0.84 times as many shingles as there are for each difference at the threshold.
        reach, parts = (percent / 100) ** 0.5, []
        least = 0.21 * (100 + percent) / max(100 - percent, 1)
        levels = [np.floor(np.log2(np.maximum(sizes * r, 1) / least)).astype(int) for r in (reach, 1 / reach)]
        for bits in range(1, 1 + max(levels[1], default=0)):
            used = ((levels[0] == bits) | (levels[1] == bits))[owners]
            if used.any():
                parts.append(_signatures(values[used], owners[used], bits))
        who = np.concatenate([p[0] for p in parts]) if parts else np.empty(0, dtype=np.int64)
        what = np.concatenate([p[1] for p in parts]) if parts else np.empty(0, dtype=np.uint64)
        order = np.argsort(who, kind="stable")
        offsets = np.searchsorted(who[order], np.arange(len(sizes) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(what[order].view(np.int64)),
                                         type=pa.list_(pa.field("element", pa.int64(), False)))
        return pa.StructArray.from_arrays(
            [pa.array(sizes.astype(np.int32)), pa.array(digests.view(np.int64)), lists],
            fields=[pa.field("n_shingles", pa.int32(), False), pa.field("class_hash", pa.int64(), False),
                    pa.field("signatures", lists.type, False)])

    return sketch.asNondeterministic()


def _packed_sets(length: int):
    @in_slices
    def packed_sets(texts: pa.Array) -> pa.Array:
        values, bounds = shingle_sets(texts, length)
        return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], type=pa.binary())

    return packed_sets


class CountTree:
    """An R-tree over vectors of shingle counts, packed by set size and then by the most varied coordinate."""

    FAN = 16

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        slab = np.argsort(np.argsort(sizes, kind="stable")) // self.FAN ** 2
        self.order = np.lexsort((counts[:, counts.var(axis=0).argmax()], slab))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > self.FAN:
            most, least = self.levels[-1]
            starts = np.arange(0, len(least), self.FAN)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)))

    def search(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Members whose overlap with the given set may reach the similarity, closest bound first."""
        nodes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            bound = np.minimum(most[nodes], counts).sum(axis=1)
            near = (100 + percent) * bound >= percent * (size + least[nodes])
            nodes, bound = nodes[near], bound[near]
            if depth:
                nodes = (nodes[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][1])]
        return self.order[nodes[np.argsort(-bound, kind="stable")]]


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all pairs with the given similarity would."""
    sizes = np.array([len(s) for s in sets])
    counts = np.stack([np.bincount(s % np.uint64(COORDINATES), minlength=COORDINATES) for s in sets])
    tree, component, links = CountTree(counts, sizes), np.arange(len(sets)), []
    for i in range(len(sets)):
        near = tree.search(counts[i], sizes[i], percent)
        near = near[(near < i) & (component[near] != component[i])]
        while len(near):
            j, near = near[0], near[1:]
            small, large = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
            places = np.minimum(np.searchsorted(large, small), len(large) - 1)
            shared = int((large[places] == small).sum())
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((i, int(j)))
                component[component == component[j]] = component[i]
                near = near[component[near] != component[i]]
    return links


def _link_cluster(length: int, percent: int):
    pack = _packed_sets(length)

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_pylist()
        sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for chunk in table["text"].chunks for s in pack(chunk)]
        links = similar_links(sets, percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return link


def group_similar(docs: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``.

    Documents are linked when ``percent`` of the union of their shingle sets
    (``length`` words each, A-Z folded) is shared.  ``component_id`` is the
    smallest key that links reach.  Documents without words are linked with
    nothing.  Rows with a null key get the component of the documents they
    resemble, or null.  Similarities below 80 percent are not supported, as
    the candidate search is laid out for them.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    sketches = texts.select("id", _sketch(length, percent)("text").alias("s")).select("id", "s.*").checkpoint()
    classes = (sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("class_hash")
               .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("signatures").alias("signatures")).checkpoint())

    offers = classes.select("first_id", F.explode("signatures").alias("signature"))
    hubs = (offers.groupBy("signature").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last"))
            .where("hub < last").drop("last"))
    candidates = offers.join(hubs, "signature").where("first_id != hub").select(F.col("first_id").alias("a"),
                                                                                F.col("hub").alias("b"))
    clusters = connected_components(candidates)

    members = clusters.join(classes.select("first_id", "class_hash", "n_shingles"), F.col("node") == F.col("first_id"))
    tiles = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))
    members = members.join(tiles, "component").select("component", "first_id", "tiles").checkpoint()
    # Most documents resemble no other, so their texts stay where they are.  Texts are smaller than their shingle sets.
    near = with_mark(texts, "id", members.select(F.col("first_id").alias("id")), "near").where("near").drop("near")
    sets = (near.join(members.hint("shuffle_hash"), F.col("id") == F.col("first_id"))
            .select("component", "id", "tiles", "text"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                           lambda other: F.struct(F.least(tile, other), F.greatest(tile, other)))
    links = (sets.select("component", "id", "text", F.explode(meetings).alias("meeting"))
             .groupBy("component", "meeting").applyInArrow(_link_cluster(length, percent), "a long, b long"))
    found = connected_components(links)

    named = (classes.join(found, F.col("first_id") == F.col("node"), "left")
             .select("class_hash", F.coalesce("component", "first_id").alias("component_id")))
    return (sketches.join(named, "class_hash", "left")
            .select(F.col("id").alias(key), F.col("n_shingles").cast("bigint").alias("n_shingles"),
                    F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with only the first document of each group of near duplicates, columns unchanged.

    Rows that share a key are one document, of which one row stays.  Rows
    without a key stay, as do documents without words.
    """
    groups = group_similar(docs, length, percent, key, text).where(F.col(key).isNotNull())
    first, rows = free_name(docs, "_first"), free_name(docs, "_rows")
    # Only documents that go, or have several rows, are looked up; all others stay where they are.
    doubtful = (groups.groupBy(key).agg(F.max(F.col(key) == F.col("component_id")).alias(first), F.count(F.lit(1)).alias(rows))
                .where(~F.col(first) | (F.col(rows) > 1)).drop(rows).checkpoint())
    mark = free_name(docs, "_mark")
    marked = with_mark(docs, key, doubtful.select(key), mark)
    looked_up = (marked.where(mark).drop(mark).join(doubtful, key, "left").where(F.coalesce(first, F.lit(True)))
                 .select(*docs.columns).dropDuplicates([key]))
    return marked.where(~F.col(mark)).drop(mark).unionByName(looked_up)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: 90% of the three-word shingles shared."""
    return group_similar(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), 3, 90)
