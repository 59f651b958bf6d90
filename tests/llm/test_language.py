"""The language model's size in a task, and words that are too short for long n-grams."""

import tracemalloc
from collections import Counter

import numpy as np
from pyspark import cloudpickle

from railspark.llm.language import LanguageModel


def test_a_task_holds_few_bytes_a_term():
    # Made-up words, half of them in both languages.
    counts = {"xx": Counter(f"w{i:x}" for i in range(30_000)), "yy": Counter(f"w{i:x}" for i in range(15_000, 45_000))}
    packed = cloudpickle.dumps(LanguageModel(counts))
    tracemalloc.start()
    model = cloudpickle.loads(packed)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 45_000 * 100
    scores = model.of_words(["w1", "wafc7", "w1zz"])
    assert np.array_equal(scores.argmax(axis=1)[:2], [0, 1]) and np.isfinite(scores).all()


def test_one_letter_words():
    model = LanguageModel({"xx": Counter("aab"), "yy": Counter("ccd")})
    assert model.of_words(["a", "d", "acc"]).argmax(axis=1).tolist() == [0, 1, 0]
