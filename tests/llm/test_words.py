"""Hashed words against Python's own splitting of bytes."""

import random

import numpy as np
import pyarrow as pa

from touchline.llm import words


def check(texts, lower=False):
    hashes, bounds = words.hashed_words(pa.array(texts, type=pa.string()), lower)
    seen = {}
    for i, text in enumerate(texts):
        expected = (text or "").encode()
        expected = (expected.lower() if lower else expected).split()
        own = hashes[bounds[i]:bounds[i + 1]].tolist()
        assert len(own) == len(expected)
        for word, value in zip(expected, own):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_words_of_texts(monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "b a", "\ta b\x1cc \r\n", "A a", "x" * 3000] + [
        "".join(rng.choices("abAé \n\t", k=rng.randint(0, 80))) for _ in range(300)]
    for block in (16, 1 << 19):
        monkeypatch.setattr(words, "_BLOCK", block)
        for lower in (False, True):
            check(texts, lower)
    check([])
    check([None, None])


def test_sliced_array():
    whole = pa.array(["a b", "c", "d e f"])
    hashes, bounds = words.hashed_words(whole.slice(1, 2))
    assert bounds.tolist() == [0, 1, 4] and len(hashes) == 4


def test_windows():
    hashes, bounds = words.hashed_words(pa.array(["a b c", "x", "a b c d", "b c d"]))
    values, starts, owners = words.windows(hashes, bounds, 3)
    assert owners.tolist() == [0, 2, 2, 3] and starts.tolist() == [0, 4, 5, 8]
    assert values[0] == values[1] and values[2] == values[3] and len(np.unique(values)) == 2


def test_slices_join_up(monkeypatch):
    monkeypatch.setattr(words, "_SLICE", 5)
    sizes = words.in_slices(lambda texts: pa.array([len(t.as_py() or "") for t in texts], pa.int64()))
    texts = ["abc", None, "", "d" * 20, "e", "fg", "hijk", ""]
    assert sizes(pa.array(texts)).to_pylist() == [len(t or "") for t in texts]
    assert sizes(pa.array([], pa.string())).to_pylist() == []
