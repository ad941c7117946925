"""Scoring texts with a class-based n-gram model.

The probability of a token is that of its class after the class of the word
before it, times that of the token within its class.  Classes start from an
exchange clustering of the most frequent words: words move, one at a time, to
the class that makes the training text most likely.  Then every other word of
the training text moves to the class that its own contexts make most likely,
by counts per word and context that Spark groups.  The number of classes is
the cube root of that of the words, so the model grows with the corpus.

Tasks hold the classes of the most frequent words only; those of all others
stay in a table that is joined.  As contexts, these others count as one class.
Words that training lacks share the probability of words seen once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.words import hashed_words, in_slices, mix
from touchline.session import ensure_checkpoint_dir

SEED_WORDS = 1200  # clustered by exchange, one at a time
FREQUENT = 1 << 18  # words whose classes tasks hold, about 7 MB; all others are joined
GROWTH = 1 / 3  # there are as many classes as words to this power
PRIOR = 100  # how many tokens the overall shares of classes weigh in each context
END = np.uint64(1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, A-Z folded, with one end token after each text."""
    hashes, bounds = hashed_words(texts, lower=True)
    out = np.full(len(hashes) + len(bounds) - 1, END)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out[np.arange(len(hashes)) + owners] = hashes
    return out, bounds + np.arange(len(bounds))


@dataclass
class Frequent:
    """Frequent words by hash, the end token among them, with counts and classes (-1: none yet).

    With ``size`` classes, class ``size`` is the end and ``size + 1`` all unseen
    words; as contexts, these two numbers are the start and all other words.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    size: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of words; -1 for others."""
        places = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[places] == hashes, places, -1)

    def contexts(self, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The class of the word before each token."""
        classes = np.where(places >= 0, self.classes[places], -1)
        before = np.roll(np.where(classes >= 0, classes, self.size + 1), 1)
        before[bounds[:-1]] = self.size
        return before


def _count(docs: DataFrame, keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """How often (n) each pair (key, context) occurs that ``keys(texts)`` yields, for some megabytes of texts at a time."""

    @in_slices
    def count_slice(texts: pa.Array) -> pa.Array:
        key, context = keys(texts)
        key = key.astype(np.uint64)
        _, first, n = np.unique(mix(key + mix(context.astype(np.uint64) + np.uint64(1))),
                                return_index=True, return_counts=True)
        return pa.StructArray.from_arrays([pa.array(key[first].view(np.int64)), pa.array(context[first].astype(np.int32)),
                                           pa.array(n.astype(np.int64))], ["key", "context", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(count_slice(batch.column("text")))

    return docs.select("text").mapInArrow(count, "key long, context int, n long")


def exchange_classes(pairs: np.ndarray, classes: int, passes: int = 12) -> np.ndarray:
    """Cluster words by their bigram counts ``pairs[before, after]``, most frequent word first.

    Each word in turn goes to the class with the highest likelihood of the
    class bigrams, until a pass moves none.
    """
    n = len(pairs)
    assigned = np.arange(n) % classes
    member = np.eye(classes)[assigned]
    after, before = pairs @ member, pairs.T @ member  # (word, class): class after, class before the word
    joint = member.T @ after
    term = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(passes):
        moved = 0
        for w in range(n):
            old, own = assigned[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            rows, columns = joint.sum(axis=1) + left, joint.sum(axis=0) + right
            gain = (term(joint + right) - term(joint)).sum(axis=1) + (term(joint + left[:, None]) - term(joint)).sum(axis=0)
            corner = np.diag(joint)
            gain += term(corner + right + left + own) - term(corner + right) - term(corner + left) + term(corner)
            gain -= term(rows + right.sum() + own) - term(rows) + term(columns + left.sum() + own) - term(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                assigned[w], moved = new, moved + 1
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return assigned


def count_contexts(train: DataFrame, frequent: Frequent, others: bool) -> DataFrame:
    """Per word (key) its count n and the list ``seen`` of its contexts; with ``others``, for words not in ``frequent``."""

    def keys(texts: pa.Array):
        found, bounds = tokens(texts)
        places = frequent.find(found)
        wanted = (places < 0) == others
        return found[wanted], frequent.contexts(places, bounds)[wanted]

    counted = _count(train, keys)
    if not others:  # the others are too rare for their partial counts to matter, so these are listed as they are
        counted = counted.groupBy("key", "context").agg(F.sum("n").alias("n"))
    return counted.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list(F.struct("context", "n")).alias("seen")).checkpoint()


def class_of(frequent: Frequent, steps: np.ndarray | None = None) -> Column:
    """The class of a word in ``frequent``; for others the one that best fits their contexts, or -1 without ``steps``."""
    size = frequent.size
    if steps is not None:
        steps = steps[:size]
        fit = np.log((steps + 0.5) / (steps + 0.5).sum(axis=0)) - np.log((steps.sum(axis=1) + 1) / (steps.sum() + size))[:, None]

    @F.arrow_udf("int")
    def classes(keys: pa.Array, seen: pa.Array) -> pa.Array:
        places = frequent.find(keys.to_numpy(zero_copy_only=False).view(np.uint64))
        found = np.where(places >= 0, frequent.classes[places], -1)
        if steps is not None and len(keys):
            pairs = seen.flatten()
            context, n = (pairs.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cells = np.repeat(np.arange(len(keys)), seen.value_lengths().to_numpy(zero_copy_only=False)) * (size + 2) + context
            counts = np.bincount(cells, n, minlength=len(keys) * (size + 2)).reshape(len(keys), -1)
            found = np.where(found >= 0, found, (counts @ fit.T).argmax(axis=1))
        return pa.array(found.astype(np.int32))

    return classes("key", "seen")


def frequent_steps(train: DataFrame, frequent: Frequent) -> np.ndarray:
    """How often the classes of ``frequent`` follow each context, as ``class_steps`` does for words in a table."""

    def keys(texts: pa.Array):
        found, bounds = tokens(texts)
        places = frequent.find(found)
        context = frequent.contexts(places, bounds)
        once = (places >= 0) & (frequent.counts[places] == 1)
        classes = np.concatenate([frequent.classes[places[places >= 0]], np.full(once.sum(), frequent.size + 1)])
        return classes, np.concatenate([context[places >= 0], context[once]])

    table = _count(train, keys).groupBy("key", "context").agg(F.sum("n").alias("n")).toArrow()
    steps = np.zeros((frequent.size + 2, frequent.size + 2))
    steps[table["key"].to_numpy(), table["context"].to_numpy()] = table["n"].to_numpy()
    return steps


def class_steps(words: DataFrame, size: int) -> np.ndarray:
    """How often each class follows each context; unseen words count as often as words seen once."""
    pairs = words.where("class >= 0").select("class", (F.col("n") == 1).cast("long").alias("once"), F.inline("seen"))
    table = pairs.groupBy("class", "context").agg(F.sum("n").alias("n"), F.sum("once").alias("once")).toArrow()
    steps = np.zeros((size + 2, size + 2))
    at = table["class"].to_numpy(), table["context"].to_numpy()
    steps[at] = table["n"].to_numpy()
    np.add.at(steps[size + 1], at[1], table["once"].to_numpy())
    return steps


def smoothed(steps: np.ndarray) -> np.ndarray:
    """Probability of each class after each context; what a context has seen little of comes near the overall shares."""
    overall = (steps.sum(axis=1, keepdims=True) + 0.5) / (steps.sum() + 0.5 * len(steps))
    return (steps + PRIOR * overall) / (steps.sum(axis=0) + PRIOR)


def seed_classes(train: DataFrame, counts: DataFrame, distinct: int, ends: int) -> Frequent:
    """The frequent words, of which the first ones have classes from exchange clustering."""
    top = counts.where(F.col("key") != int(END)).orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    words = np.concatenate([top["key"].to_numpy().view(np.uint64), [END]])
    order = np.argsort(words)
    rank = np.concatenate([np.arange(top.num_rows), [1 << 30]])[order]
    size = max(1, round(distinct ** GROWTH))
    frequent = Frequent(words[order], np.concatenate([top["n"].to_numpy(), [ends]])[order].astype(float),
                        np.full(len(words), -1), size)
    seeds = min(SEED_WORDS, top.num_rows)

    def seed_pairs(texts: pa.Array):
        found, bounds = tokens(texts)
        places = frequent.find(found)
        ranks = np.where(places >= 0, rank[places], 1 << 30)
        both = (ranks[1:] < seeds) & (ranks[:-1] < seeds)  # an end lies between two texts
        return ranks[1:][both], ranks[:-1][both]

    table = _count(train, seed_pairs).groupBy("key", "context").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((seeds, seeds))
    pairs[table["context"].to_numpy(), table["key"].to_numpy()] = table["n"].to_numpy()
    inside = rank < seeds
    frequent.classes[inside] = exchange_classes(pairs, size)[rank[inside]]
    frequent.classes[frequent.words == END] = size
    return frequent


def learn_classes(train: DataFrame, counts: DataFrame, distinct: int, ends: int) -> tuple[Frequent, DataFrame, np.ndarray]:
    """The frequent words with their classes, all others as (key, n, class), and how often classes follow contexts."""
    frequent = seed_classes(train, counts, distinct, ends)
    near = count_contexts(train, frequent, others=False)
    steps = class_steps(near.withColumn("class", class_of(frequent)), frequent.size)
    chosen = near.select("key", class_of(frequent, steps).alias("class")).toArrow()
    frequent.classes[frequent.find(chosen["key"].to_numpy().view(np.uint64))] = chosen["class"].to_numpy()
    steps = frequent_steps(train, frequent)
    others = count_contexts(train, frequent, others=True).withColumn("class", class_of(frequent, steps))
    return frequent, others.select("key", "n", "class"), steps + class_steps(others, frequent.size)


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows where ``held_out`` is false.

    Returns the key, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (smoothed single-token model) and score (the class
    model), both log10 probabilities of the whole text.  A null or empty text
    is just its end.  Where nothing is known, every word counts as unseen.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(key).alias("id"), held_out.alias("held_out"), F.col(text).cast("binary").alias("text"))
    train = docs.where(~F.col("held_out"))

    def all_tokens(texts: pa.Array):
        found, _ = tokens(texts)
        return found, np.zeros(len(found), dtype=np.int32)

    counts = _count(train, all_tokens).groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct, once, ends = counts.agg(
        F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.sum(F.when(F.col("key") == int(END), F.col("n")))).first()
    total, ends = total or 0, ends or 0
    frequent, words, steps = learn_classes(train, counts, distinct, ends)
    spread = float(np.log10(total + 0.5 * (distinct + 1)))
    # What a word adds apart from the logarithm of its own count, by class and context.
    sizes = steps.sum(axis=1)
    sizes[frequent.size], sizes[frequent.size + 1] = ends, once + 1
    value = np.log10(smoothed(steps)) - np.log10(np.maximum(sizes, 1))[:, None]
    model = spark.sparkContext.broadcast((frequent, value))

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base: double, score: double,"
                 " others: array<struct<key: bigint, context: int>>>")
    @in_slices
    def score(texts: pa.Array) -> pa.Array:
        frequent, value = model.value
        found, bounds = tokens(texts)
        places = frequent.find(found)
        known, context = places >= 0, frequent.contexts(places, bounds)
        count = frequent.counts[places]
        base = np.where(known, np.log10(count + 0.5) - spread, 0.0)
        scores = np.where(known, value[frequent.classes[places], context] + np.log10(np.maximum(count, 1)), 0.0)
        sums = lambda x: np.add.reduceat(x, bounds[:-1]) if len(bounds) > 1 else x[:0]
        offsets = np.concatenate([[0], np.cumsum(sums((~known).astype(np.int64)))]).astype(np.int32)
        others = pa.StructArray.from_arrays([pa.array(found[~known].view(np.int64)), pa.array(context[~known].astype(np.int32))],
                                            ["key", "context"])
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(bounds)), pa.array(sums((known & (count > 0)).astype(np.int64))), pa.array(sums(base)),
             pa.array(sums(scores)), pa.ListArray.from_arrays(pa.array(offsets), others)],
            ["n_tokens", "n_known", "base", "score", "others"])

    scored = (docs.select("id", "held_out", score.asNondeterministic()("text").alias("s")).select("id", "held_out", "s.*")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    grid = np.indices(value.shape).reshape(2, -1)
    values = spark.createDataFrame(pa.table({"class": grid[0], "context": grid[1], "value": value.ravel()}))
    count = F.coalesce("n", F.lit(0))
    others = (scored.select("row", F.inline("others")).join(words, "key", "left")
              .withColumn("class", F.coalesce("class", F.lit(frequent.size + 1)))
              .join(F.broadcast(values), ["class", "context"]).groupBy("row")
              .agg(F.count("n").alias("more_known"), F.sum(F.log10(count + 0.5) - spread).alias("more_base"),
                   F.sum(F.col("value") + F.log10(F.greatest(count, F.lit(1)))).alias("more_score")))
    more = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return (scored.drop("others").join(others, "row", "left")
            .select(F.col("id").alias(key), "held_out", "n_tokens", more("n_known", "more_known"),
                    F.lit(total).cast("bigint").alias("train_tokens"), more("base", "more_base").alias("base_score"),
                    more("score", "more_score")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents; a fifth of them, chosen by id, is kept out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_documents(docs, held_out)
