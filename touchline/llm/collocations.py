"""Phrases whose words occur together more often than apart.

All phrases of up to four words are counted from one stream.  Every word that
may start a phrase contributes its window of four words, and the windows are
sorted by their first word, then the second and so on.  In this prefix order
all occurrences of a phrase lie side by side, so one pass gives the counts of
all lengths.  The phrases that are frequent enough are then joined, as sorted
streams, with their first parts (prefix order) and their last parts (suffix
order), which gives the counts on both sides of every cut, and with the
phrases that are one word longer.

Words are 64-bit hashes of language and word until the end.  Two words are
taken for one another with a probability of about (distinct words)^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.spans import span_hashes
from touchline.llm.words import mix, text_bytes
from touchline.session import ensure_checkpoint_dir

LENGTH = 4
WORDS = [f"w{k + 1}" for k in range(LENGTH)]
# Bits of the broadcast table of frequent words (16 MB, whatever the size of the corpus).
TABLE_BITS = 27
# Bytes handled at a time; a piece is never cut.
_SLICE = 2 << 20

_APART = np.zeros(256, dtype=bool)
_APART[list(b".,;:!?\n\v\f\r")] = True
_BLANK = _APART.copy()
_BLANK[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _cut(data: np.ndarray, begin: int, last: int) -> int:
    """Where to stop before ``last`` so that no piece is cut, some megabytes on or after the first piece."""
    stop = begin
    while True:
        begin, stop = stop, stop + _SLICE
        if stop >= last:
            return last
        ends = np.flatnonzero(_APART[data[begin:stop]])
        if len(ends):
            return begin + int(ends[-1]) + 1


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(langs)
    return mix(span_hashes(data, offsets[:-1], offsets[1:]))


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(langs, data, starts, ends, owners, words, joined)`` for some megabytes of texts at a time.

    Word i is ``data[starts[i]:ends[i]]`` in the language ``langs[owners[i]]``, ``words[i]`` the hash of both, and
    ``joined[i]`` says whether word i + 1 goes on with its piece.
    """
    data, offsets = text_bytes(batch.column("text"))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE, side="right")) - 1)
        langs, begin, last = batch.column("lang").slice(at, end - at), int(offsets[at]), int(offsets[end])
        salts = _lang_hashes(langs)
        while begin < last:
            stop = _cut(data, begin, last)
            part, opens = _LOWER[data[begin:stop]], np.maximum(offsets[at:end] - begin, 0)
            breaks = np.zeros(len(part) + 1, dtype=bool)
            breaks[opens] = True
            solid = ~_BLANK[part]
            first, final = solid.copy(), solid
            first[1:] &= ~solid[:-1] | breaks[1:-1]
            final[:-1] &= ~solid[1:] | breaks[1:-1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(final) + 1
            if len(starts):
                pieces = np.cumsum(_APART[part] | breaks[:-1], dtype=np.int32)[starts]
                owners = np.searchsorted(opens, starts, side="right") - 1
                words = mix(span_hashes(part, starts, ends) ^ salts[owners])
                words[words == 0] = 1
                yield langs, part, starts, ends, owners, words, np.append(pieces[1:] == pieces[:-1], False)
            begin = stop
        at = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, w1, n): the words of some megabytes at a time; all words of a text together count as the empty word."""
    for batch in batches:
        for langs, data, starts, ends, owners, words, _ in _parts(batch):
            values, first, counts = np.unique(words, return_index=True, return_counts=True)
            found = pa.array([data[a:b].tobytes() for a, b in zip(starts[first], ends[first])], pa.binary())
            yield pa.record_batch({"lang": langs.take(pa.array(owners[first])), "word": found,
                                   "w1": pa.array(values.view(np.int64)), "n": pa.array(counts)})
            yield pa.record_batch({"lang": langs, "word": pa.array([b""] * len(langs), pa.binary()),
                                   "w1": pa.array(_lang_hashes(langs).view(np.int64)),
                                   "n": pa.array(np.bincount(owners, minlength=len(langs)))})


def frequent_words(texts: DataFrame, least: int) -> DataFrame:
    """(lang, word, w1, n) of the words of ``texts`` (lang, text) that occur ``least`` times, and of the empty word."""
    counted = texts.mapInArrow(_count_words, "lang binary, word binary, w1 long, n long")
    counted = counted.groupBy("w1", F.col("lang").cast("string").alias("lang"), F.col("word").cast("string").alias("word")).agg(
        F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("word") == "")).checkpoint()


def _word_table(words: DataFrame) -> np.ndarray:
    """A table of 2^27 bits in which the words' bits are set, gathered as 64-bit cells."""
    place = F.shiftrightunsigned("w1", 64 - TABLE_BITS)
    cells = (words.groupBy(F.shiftright(place, 6).alias("cell"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(w1, {64 - TABLE_BITS}) & 63 as int))")).alias("bits"))
             .toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, dtype=np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def _in_table(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    places = words >> np.uint64(64 - TABLE_BITS)
    return (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _windows(shared):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(w1 .. w4, n): each frequent word with up to three frequent words that follow it in its piece, else 0."""
        for batch in batches:
            for *_, words, joined in _parts(batch):
                known = _in_table(shared.value, words)
                joined = joined & known & np.append(known[1:], False)
                at = np.flatnonzero(joined)
                columns, on = [words[at]], np.ones(len(at), dtype=bool)
                for k in range(1, LENGTH):
                    on = on & joined[np.minimum(at + k - 1, len(words) - 1)]
                    columns.append(np.where(on, words[np.minimum(at + k, len(words) - 1)], 0))
                table = pa.table([pa.array(c.astype(np.uint64).view(np.int64)) for c in columns], WORDS)
                counted = table.group_by(WORDS).aggregate([([], "count_all")]).sort_by([(w, "ascending") for w in WORDS])
                yield from counted.select([*WORDS, "count_all"]).rename_columns([*WORDS, "n"]).to_batches()

    return windows


def _prefix_counts(least: int):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of all phrases in windows that arrive in prefix order.

        A phrase at the edge of a batch may go on in the next one, here or in
        another task.  Its partial count is passed on; all others are final.
        """
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(w).to_numpy() for w in WORDS]
            sums = np.concatenate([[0], np.cumsum(batch.column("n").to_numpy())])
            new = np.zeros(batch.num_rows, dtype=bool)
            new[0] = True
            for k in range(LENGTH):
                new[1:] |= columns[k][1:] != columns[k][:-1]
                if k == 0:
                    continue
                starts = np.flatnonzero(new)
                n = np.diff(sums[np.append(starts, batch.num_rows)])
                out = n >= least
                out[[0, -1]] = True
                out &= columns[k][starts] != 0
                starts = starts[out]
                yield pa.record_batch([*[pa.array(columns[i][starts] if i <= k else np.zeros(len(starts), dtype=np.int64))
                                         for i in range(LENGTH)], pa.array(n[out])], [*WORDS, "n"])

    return counts


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(w1 .. w4, n) of the phrases of two to four words that occur ``least`` times; unused places are 0."""
    shared = texts.sparkSession.sparkContext.broadcast(_word_table(words.where("word != ''")))
    layout = ", ".join(f"{c} long" for c in [*WORDS, "n"])
    ordered = texts.mapInArrow(_windows(shared), layout).repartitionByRange(*WORDS).sortWithinPartitions(*WORDS)
    found = ordered.mapInArrow(_prefix_counts(least), layout).groupBy(*WORDS).agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= least).checkpoint()


def _with_parts(phrases: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """Phrases of ``size`` words with the counts of all their first and last parts, joined in prefix and suffix order."""
    first = shorter.select(*WORDS[:size - 1], "lang", F.col("phrase").alias("start"),
                           F.array_append("left", F.col("n")).alias("left"))
    last = shorter.select(*[F.col(WORDS[k]).alias(WORDS[k + 1]) for k in range(size - 1)],
                          F.substring_index("phrase", " ", -1).alias("word"), F.array_append("right", F.col("n")).alias("right"))
    return (phrases.select(*WORDS[:size], "n").join(first.hint("merge"), WORDS[:size - 1])
            .join(last.hint("merge"), WORDS[1:size])
            .select(*WORDS[:size], "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "n", "left", "right"))


def _longest_use(phrases: DataFrame, longer: DataFrame, size: int) -> DataFrame:
    """``phrases`` with the count of the most frequent phrase that is one word longer and holds them (0 if none)."""
    left = longer.select(*WORDS[:size], F.col("n").alias("within"))
    right = longer.select(*[F.col(WORDS[k + 1]).alias(WORDS[k]) for k in range(size)], F.col("n").alias("within"))
    most = left.unionByName(right).groupBy(*WORDS[:size]).agg(F.max("within").alias("within"))
    return phrases.join(most.hint("merge"), WORDS[:size], "left").fillna(0, "within")


def _times(count: str, factor: int) -> str:
    """An exact product that may pass 64 bits, as an expression."""
    return f"(cast({count} AS decimal(28, 0)) * cast({factor} AS decimal(10, 0)))"


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, covered: int = 80,
                 top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A-Z are folded.  Phrases do not cross ``.,;:!?`` or line ends.  ``a`` is
    the count of the phrase, ``l`` and ``r`` those of its two parts at the
    weakest cut, ``n`` that of all words of the language, and ``score`` is 2
    million times a / (l + r), rounded down.  Phrases that occur fewer than
    ``least`` times are left out, as are those that lie within a longer one
    for ``covered`` percent of their occurrences.  Ties go to the more
    frequent phrase, then to the first by bytes.  Null and empty texts have
    no words; a null language is called ``und``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(lang, F.lit("und")).cast("binary").alias("lang"),
                        F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    words = frequent_words(texts, least)
    phrases = frequent_phrases(texts, words, least)
    none = F.array().cast("array<bigint>")
    levels = [words.where("word != ''").select("w1", "lang", F.col("word").alias("phrase"), "n",
                                              none.alias("left"), none.alias("right"))]
    for size in range(2, LENGTH + 1):
        own = phrases.where(F.col(WORDS[size - 1]) != 0)
        own = own.where(F.col(WORDS[size]) == 0) if size < LENGTH else own
        levels.append(_with_parts(own, levels[-1], size).checkpoint())
    kept = []
    for size in range(2, LENGTH + 1):
        level = levels[size - 1]
        used = _longest_use(level, levels[size], size) if size < LENGTH else level.withColumn("within", F.lit(0))
        used = used.where(f"{_times('within', 100)} < {_times('n', covered)}")
        parts = [(k, f"`left`[{k - 1}]", f"`right`[{size - k - 1}]") for k in range(1, size)]
        cuts = [F.expr(f"struct({_times('n', 2_000_000)} div ({l} + {r}) AS score, {k} AS k, {l} AS l, {r} AS r)")
                for k, l, r in parts]
        kept.append(used.select("lang", "phrase", F.col("n").alias("a"), F.array_min(F.array(*cuts)).alias("cut")))
    scored = kept[0].unionByName(kept[1]).unionByName(kept[2])
    totals = words.where("word = ''").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that are best treated as one unit."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet").select("lang", "text"))
