"""Token alignment against a plain walk over the bytes of each text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from touchline.llm import alignment

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Texts made up for the test; the tokenizers disagree on the bytes of those with a ▁.
ODD_TEXTS = [None, "", " ", "a", "a▁b", "▁", "<|endoftext|> </s>", "naïve Überprüfung 漢字 😀‍👩", "x\n\ty  z ", "a" * 3000,
             " " * 2000, "the the the", "the the the", "\x00 é\r\n"]


def plain(texts):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256."""
    first = tokenizers.Tokenizer.from_file(FIRST)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    sizes = [alignment.load_vocabulary(path).tokens for path in (FIRST, SECOND)]
    out, links, held = [], [], Counter()
    for text in texts:
        text = text or ""
        ids = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if "▁" in text:
            ids = [[], []]
        # The tokens of each side by the bytes that they cover.
        covers = [[i for i, t in enumerate(side) for _ in range(len(sizes[k][t].as_py()))] for k, side in enumerate(ids)]
        assert len(covers[0]) == len(covers[1])
        pairs = sorted(set(zip(*covers)))
        cuts = [i for i in range(1, len(covers[0])) if covers[0][i] != covers[0][i - 1] and covers[1][i] != covers[1][i - 1]]
        edges = [0, *cuts, len(covers[0])] if covers[0] else []
        groups = ["|".join(",".join(str(ids[k][t]) for t in sorted(set(covers[k][a:b]))) for k in (0, 1))
                  for a, b in zip(edges[:-1], edges[1:])]
        links.append([(ids[0][a], ids[1][b]) for a, b in pairs])
        held.update(set(links[-1]))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(ids[0]), len(ids[1]), len(groups), len(pairs), digest))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(*row[:4], sum(held[p] == most[p[0]] for p in own), sum(held[p] for p in own), row[4])
            for row, own in zip(out, links)]


FIELDS = [f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")]


@pytest.mark.parametrize("frequent", [0, 40, alignment.FREQUENT])
def test_equals_plain_walk(spark, frequent):
    rng = random.Random(8)
    texts = ODD_TEXTS + ["".join(rng.choices(["the", "ing ", " an", "é", ".", "漢", "\n", "19", "'s "], k=rng.randint(1, 200)))
                         for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, alignment string, row int")
    got = alignment.align_documents(docs.repartition(3), FIRST, SECOND, frequent=frequent)
    assert got.columns == ["doc_id", "alignment", "row"]
    rows = {r[0]: tuple(r[1:]) for r in got.select("doc_id", *FIELDS).collect()}
    assert [rows[i] for i in range(len(texts))] == plain(texts)


def test_groups_break_where_both_sides_end():
    starts, ends = np.array([0, 2, 5, 0, 1, 5]), np.array([2, 5, 6, 1, 5, 6])
    order, groups = alignment.coalesce_intervals(starts, ends, np.repeat([0, 1], 3))
    assert order.tolist() == [0, 3, 4, 1, 2, 5] and groups.tolist() == [0, 0, 0, 0, 1, 1]


def test_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = alignment.document_alignment(spark, odd, FIRST, SECOND).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(d.doc_id, *row) for d, row in zip(docs, plain([d.text for d in docs]))], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, FIRST, SECOND).count() == 0
