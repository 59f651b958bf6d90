"""Phrase mining against counting every phrase, on small made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

from railspark.llm import collocations as module
from railspark.llm.collocations import collocations

draw = random.Random(3)
WORDS = ["New", "york", "ÉTÉ", "été", "a", "b", "c", "the", "x" * 300, "-", "n o", "+"]


def text(n):
    return "".join(draw.choice(WORDS) + draw.choice([" "] * 9 + ["\t", "  ", ". ", ",", "\n", "\r", " ;!"])
                   for _ in range(n))


# Made-up texts; groups include one named like the mark of a missing one.
ROWS = [(draw.choice(["en", "de", "-", "", None]), text(draw.randint(0, 60))) for _ in range(120)]
ROWS += [("en", None), ("en", ""), ("fr", " \n\t. "), ("es", text(4000)), (None, None), ROWS[0], ROWS[0],
         ("it", "the the the the the the the the the the the the")]
SCHEMA = "lang string, text string"


def expected(rows, support, longest, covered, most):
    found, total = defaultdict(Counter), Counter()
    for group, content in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), content or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[group] += len(words)
            for size in range(1, longest + 1):
                found[group].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for group, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inside = {p[i:i + size] for p, a in phrases.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if 100 * a >= covered * phrases[p[i:i + size]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, cut = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            yield group, rank, phrase.decode(), -a, left, right, total[group], -score


def check(spark, monkeypatch, **settings):
    monkeypatch.setattr(module, "BLOCK_BYTES", 500)
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], SCHEMA + ", n int, phrase string")
    got = collocations(docs.repartition(5), **settings)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    values = {"support": 10, "longest": 3, "covered": settings.get("covered_percent", 50), "most": 2000}
    values |= {k: v for k, v in settings.items() if k in values}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(ROWS, **values), key=str)


def test_phrases_match_counting_all(spark, monkeypatch):
    check(spark, monkeypatch)


def test_longer_phrases_and_few_ranks(spark, monkeypatch):
    check(spark, monkeypatch, support=5, longest=5, covered_percent=70, most=7)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "MOST_BITS", 1)
    monkeypatch.setattr(module, "BITS_EACH", 0)
    monkeypatch.setattr(module, "_known", lambda phrases, packed: phrases == phrases)
    check(spark, monkeypatch, support=6)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([("en", None)], SCHEMA)).count() == 0
