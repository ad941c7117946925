"""Learned quality rules: an ordered list of threshold conjunctions over text statistics.

Rules are learned by sequential covering from documents labelled good or
bad.  A rule is grown by adding the threshold with the highest information
gain until it covers no good document, pruned on held-back rows, and the
documents it covers are set aside before the next rule is grown.  The result
is an ordinary Spark conditional expression that a person can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchline.llm.columns import free_name
from touchline.llm.words import WHITE_SPACE, hashed_words, in_slices, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_lines"]

#: What rules may test, as expressions over the counts; a text without words meets no rule on a ratio.
MEASURES = {
    "words": "n_words",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "capitals": "try_divide(n_upper, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "words_per_line": "try_divide(n_words, n_lines)",
}

_CONTINUATION = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, length: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, how many words lie in a run of ``length`` words that the text holds twice or more."""
    values, starts, owners = windows(hashes, bounds, length)
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(values):
        # The owner is mixed in, so that only repeats within one text count.
        values = values ^ (owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(values)
        same = values[order][1:] == values[order][:-1]
        again = np.zeros(len(values), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        np.add.at(covered, starts[again], 1)
        np.add.at(covered, starts[again] + length, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return inside[bounds[1:]] - inside[bounds[:-1]]


@F.arrow_udf(StructType([StructField(c, LongType(), False) for c in COUNTS]))
@in_slices
def text_counts(texts: pa.Array) -> pa.Array:
    """The ``COUNTS`` of each whole text, given as bytes; a null text counts as empty."""
    hashes, bounds = hashed_words(texts)
    rows = []
    for text in texts:
        data = text.as_py() or b""
        solid = data.translate(None, WHITE_SPACE + _CONTINUATION)
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        rows.append((len(solid), len(solid) - len(solid.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                     len(solid) - len(solid.translate(None, _CAPITALS)),
                     len(solid) - len(solid.translate(None, _DIGITS)), len(lines)))
    chars, symbols, repeated_lines, upper, digits, lines = np.array(rows, dtype=np.int64).reshape(-1, 6).T
    columns = [np.diff(bounds), chars, symbols, repeated_lines, repeated_words(hashes, bounds), upper, digits, lines]
    return pa.StructArray.from_arrays([pa.array(c, type=pa.int64()) for c in columns],
                                      fields=[pa.field(c, pa.int64(), False) for c in COUNTS])


def base_failed(counts: Column) -> Column:
    """Too short to judge (under 20 words), or over 30% of the words in repeated runs."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


@dataclass(frozen=True)
class Threshold:
    measure: str
    above: bool
    value: float

    def covers(self, rows: np.ndarray) -> np.ndarray:
        column = rows[:, list(MEASURES).index(self.measure)]
        return column > self.value if self.above else column <= self.value

    def __str__(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.value!r}D"


def _covered(rule: list[Threshold], rows: np.ndarray) -> np.ndarray:
    inside = np.ones(len(rows), dtype=bool)
    for threshold in rule:
        inside &= threshold.covers(rows)
    return inside


def _best_threshold(rows: np.ndarray, bad: np.ndarray) -> tuple[float, Threshold | None]:
    """The threshold with the highest gain: bad rows kept x bits by which their share rises."""
    best, choice = 1e-9, None
    now = np.log2(bad.mean())
    for k, measure in enumerate(MEASURES):
        order = np.argsort(rows[:, k], kind="stable")
        column, hits = rows[order, k], np.cumsum(bad[order])
        cuts = np.flatnonzero(column[1:] > column[:-1])
        for above in (False, True):
            covered = len(column) - 1 - cuts if above else cuts + 1
            kept = hits[-1] - hits[cuts] if above else hits[cuts]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(kept > 0, kept * (np.log2(kept / covered) - now), 0)
            if len(gain) and gain.max() > best:
                at = int(gain.argmax())
                best = float(gain[at])
                choice = Threshold(measure, above, float((column[cuts[at]] + column[cuts[at] + 1]) / 2))
    return best, choice


def learn_rules(rows: np.ndarray, bad: np.ndarray, seed: int = 7, max_rules: int = 20,
                max_thresholds: int = 5, min_precision: float = 0.75) -> list[list[Threshold]]:
    """Rules that cover bad rows, most useful first.

    A third of the rows is held back for pruning: trailing thresholds go as
    long as (bad - good) / covered does not fall there.  Learning ends when a
    rule's precision on held-back rows is below ``min_precision``.
    """
    held = np.random.default_rng(seed).permutation(len(rows)) % 3 == 0
    rules, left = [], np.ones(len(rows), dtype=bool)
    while len(rules) < max_rules:
        rule, inside = [], left & ~held
        while len(rule) < max_thresholds and bad[inside].any() and not bad[inside].all():
            _, threshold = _best_threshold(rows[inside], bad[inside])
            if threshold is None:
                break
            rule.append(threshold)
            inside = inside & threshold.covers(rows)
        worth = []
        for size in range(1, len(rule) + 1):
            covered = bad[left & held & _covered(rule[:size], rows)]
            worth.append(2 * covered.mean() - 1 if len(covered) else -1.0)
        if not worth or max(worth) < 2 * min_precision - 1:
            break
        rule = rule[:int(np.argmax(worth)) + 1]
        rules.append(rule)
        left &= ~_covered(rule, rows)
    return rules


def rule_expression(rules: list[list[Threshold]], counts: str) -> Column:
    """The number of the first rule that a document meets, from 1; null if it meets none."""
    if not rules:
        return F.lit(None).cast("int")
    cases = " ".join(f"WHEN {' AND '.join(map(str, rule))} THEN {n}" for n, rule in enumerate(rules, 1))
    for name in COUNTS:
        cases = cases.replace(name, f"`{counts}`.{name}")
    return F.expr(f"CASE {cases} END")


def fit_quality_rules(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                      sample_rows: int = 20_000) -> list[list[Threshold]]:
    """Learn rules from labelled documents (``labels``: key, quality 0 or 1).

    At most ``sample_rows`` labelled documents are used, those with the lowest
    key hashes; only their texts are read.  Labels that are null are left out,
    and of contradicting labels the lower counts.  Without both good and bad
    documents there are no rules.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col("quality").isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("_key"), "_key").limit(sample_rows))
    measured = (docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
                .join(F.broadcast(sample), "_key")
                .select("_key", "_quality", text_counts.asNondeterministic()("_text").alias("_counts"))
                .select("_key", "_quality", "_counts.*").where("n_words > 0"))
    table = (measured.selectExpr("_key", "_quality", *[f"double({e}) AS {m}" for m, e in MEASURES.items()])
             .dropDuplicates(["_key"]).toPandas().sort_values("_key"))
    return learn_rules(table[list(MEASURES)].to_numpy(float), table["_quality"].to_numpy() == 0)


def judge_documents(docs: DataFrame, rules: list[list[Threshold]], text: str = "text",
                    counts: str = "text_counts", rule: str = "quality_rule") -> DataFrame:
    """``docs`` with a struct of text counts and the number of the first rule met (null if none)."""
    counted = docs.withColumn(counts, text_counts.asNondeterministic()(F.col(text).cast("binary")))
    return counted.withColumn(rule, rule_expression(rules, counts))


def keep_good_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that pass the base checks and meet no learned rule, with their columns unchanged.

    A null or empty text fails the base checks.  Repeated rows are judged alike.
    """
    rules = fit_quality_rules(docs, labels, text, key)
    counts, rule = free_name(docs, "text_counts"), free_name(docs, "quality_rule")
    judged = judge_documents(docs, rules, text, counts, rule)
    return judged.where(~base_failed(F.col(counts)) & F.col(rule).isNull()).drop(counts, rule)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the quality verdict of every document, with the rule that rejected it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rules = fit_quality_rules(docs, spark.read.parquet(f"{root}/labels.parquet"))
    judged = judge_documents(docs, rules).withColumn("base_failed", base_failed(F.col("text_counts")))
    return judged.select("doc_id", *[f"text_counts.{c}" for c in COUNTS[:5]], "base_failed",
                         (~F.col("base_failed") & F.col("quality_rule").isNull()).alias("kept"), "quality_rule")
