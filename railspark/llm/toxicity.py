"""Toxic passages: maximum-scoring segments of word log-odds, judged by their rarity.

*Weights.*  A term is a word or the first letters of one, so that inflected forms of a
word count together.  Its weight is the logarithm of how much more frequent it is in
toxic texts than in others, with a Dirichlet prior in proportion to its frequency in
both.  Only terms that clearly mark toxic texts are kept; all other words together have
one small negative weight.

*Passages.*  One pass over the text finds all its maximal segments: those whose sum of
weights neither grows nor can be split by taking words away or adding some.

*Calibration.*  The best segments of texts that are not toxic follow an extreme-value
law: in n words, a sum of S turns up by chance about n * exp(-rate * S) times.  The law
turns the sums of a text's passages into the probability that a clean text has such, and
with the share of toxic texts that gives the score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.arrow import add_columns, sent
from railspark.llm.labelled import count_terms, sampled_texts
from railspark.session import cut_lineage

# The model is learnt from at most so many texts of a class.
MOST_TEXTS = 10_000
PREFIXES = (6, 5, 4)
# Weight of the prior, in words.
PRIOR_WORDS = 50.0
# A term counts if it is about 20 times as frequent in toxic texts, and if its frequencies
# are so unlike that equal ones would not give them to one of all the terms by chance.
LEAST_WEIGHT = 3.0
# A passage is reported if clean texts of the same length have it this rarely.
REPORTED_CHANCE = 0.05

_letters = re.compile(r"[^\W\d_]+")


def term_chain(word: str) -> list[str]:
    """The word and its first letters (marked with ``*``), the most specific first."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def _terms(text: str) -> set[str]:
    """The distinct terms of a text."""
    return {term for word in set(_letters.findall(text.lower())) for term in term_chain(word)}


@dataclass
class ToxicityModel:
    """Weights of terms, the weight of all other words, and the extreme-value law."""

    weights: dict[str, float]
    other: float
    rate: float
    toxic_share: float

    def weight(self, word: str) -> float:
        """The weight of the word's most specific known term, or 0."""
        for term in term_chain(word):
            if term in self.weights:
                return self.weights[term]
        return 0.0


def _chance_rate(odds: list[tuple[float, float]], other: float) -> float:
    """The rate at which high sums become rare: the positive root of sum(p * exp(r * w)) = 1
    over weights w with probability p in clean texts."""
    rest = 1 - sum(p for p, _ in odds)

    def excess(rate: float) -> float:
        return sum(p * math.exp(min(rate * w, 700)) for p, w in odds) \
            + rest * math.exp(rate * other) - 1

    low, high = 1e-6, 4.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if excess(middle) > 0 else (middle, high)
    return low


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = MOST_TEXTS) -> ToxicityModel:
    """Learn from texts (doc_id, text) and their labels (doc_id, toxic: 1 or 0).

    At most ``most_texts`` texts of each class are used, and all terms that mark one.  A
    document with several labels is toxic if one of them says so.  If a class has no
    text, the model knows no terms.
    """
    classes = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id") \
        .agg(F.max(F.col("toxic").cast("int")).cast("string").alias("label"))
    shares = {row.label: row["count"] for row in classes.groupBy("label").count().collect()}
    share = shares.get("1", 0) / max(1, sum(shares.values()))
    texts = sampled_texts(docs, classes, most_texts)
    counts = cut_lineage(count_terms(texts, _terms).groupBy("term").agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == x, F.col("n"))), F.lit(0)).cast("double")
          .alias(name) for x, name in (("1", "toxic"), ("0", "clean"))]))
    is_word = ~F.col("term").endswith("*")
    totals = counts.filter(is_word).agg(F.sum("toxic"), F.sum("clean"),
                                         F.count("*")).first()
    if not (totals[0] and totals[1]):
        return ToxicityModel({}, -1.0, 1.0, min(share, 0.5))
    n_toxic, n_clean, n_terms = totals
    prior = (F.col("toxic") + F.col("clean")) * (PRIOR_WORDS / (n_toxic + n_clean))
    odds = [F.log((F.col(c) + prior) / (n + PRIOR_WORDS - F.col(c) - prior))
            for c, n in (("toxic", n_toxic), ("clean", n_clean))]
    toxic_part, both = n_toxic / (n_toxic + n_clean), F.col("toxic") + F.col("clean")
    evidence = sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (both * part))).otherwise(0.0)
                   for c, part in (("toxic", toxic_part), ("clean", 1 - toxic_part)))
    kept = (counts.select("term", "toxic", "clean", prior.alias("prior"),
                          (odds[0] - odds[1]).alias("weight"), evidence.alias("evidence"))
            .filter((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= math.log(n_terms)))
            .orderBy(F.desc("evidence"), "term").collect())
    words = [row for row in kept if not row.term.endswith("*")]
    clean = [((row.clean + row.prior) / (n_clean + PRIOR_WORDS), row.weight) for row in words]
    in_toxic = min(0.5, sum(row.toxic for row in words) / n_toxic)
    other = math.log1p(-in_toxic) - math.log1p(-min(0.4, sum(p for p, _ in clean)))
    other = min(other, -1e-4)
    return ToxicityModel({row.term: row.weight for row in kept}, other,
                         _chance_rate(clean, other), share)


def maximal_segments(weights: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, sum) of a text.

    ``weights`` has the place and weight of each word with a positive weight, in order;
    all other words weigh ``other``, which is negative.
    """
    # With the sums before and after, and the last earlier segment whose sum before is smaller.
    found: list[tuple[int, int, float, float, int]] = []
    total, following = 0.0, 0
    for place, weight in weights:
        before = total + (place - following) * other
        total, following = before + weight, place + 1
        first, start = place, before
        while True:
            skipped = len(found) - 1
            while skipped >= 0 and found[skipped][2] >= start:
                skipped = found[skipped][4]
            if skipped < 0 or found[skipped][3] >= total:
                break
            first, _, start, *_ = found[skipped]
            del found[skipped:]
        found.append((first, place, start, total, skipped))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def chance_of(sums: list[float], n_words: int, rate: float) -> float:
    """How likely a clean text of this length has segments with such sums.

    The sums are taken together, the highest first, as many as make it least likely.
    """
    least, evidence = 1.0, 0.0
    for count, one in enumerate(sorted(sums, reverse=True), 1):
        gain = rate * one - math.log(n_words)
        if gain <= 0:
            break
        evidence += gain
        log_chance = (count - 1) * math.log(evidence) - evidence \
            - math.lgamma(count + 1) - math.lgamma(count) + count * math.log(2) - math.log(2)
        least = min(least, -math.expm1(-math.exp(min(log_chance, 50.0))))
    return least


def _scorer(model: ToxicityModel):
    known: dict[str, float] = {}

    def score(text: str | None) -> tuple[float, list[dict]]:
        lowered = (text or "").lower()
        words = _letters.findall(lowered)
        new = set(words).difference(known)
        if len(known) + len(new) > 400_000:
            known.clear()
            new = set(words)
        known.update((word, model.weight(word)) for word in new)
        toxic = [(i, w) for i, w in enumerate(map(known.__getitem__, words)) if w]
        segments = maximal_segments(toxic, model.other)
        chance = chance_of([s for *_, s in segments], len(words), model.rate) if segments else 1.0
        share = model.toxic_share
        passages = []
        if segments and chance < 1:
            spans = [m.span() for m in _letters.finditer(lowered)]
            passages = [{"start": spans[a][0], "end": spans[b][1], "weight": s}
                        for a, b, s in segments
                        if chance_of([s], len(words), model.rate) <= REPORTED_CHANCE]
        return share / max(share + (1 - share) * chance, 1e-300), passages
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1 and the toxic ``passages``.

    A passage has its ``start`` and ``end`` as characters of the lower-cased text and its
    ``weight``.  Texts that are null, empty or have no known toxic term get the share of
    toxic texts as their score.  The new columns replace those of the same name; all
    others stay.
    """
    sent_model = sent(docs.sparkSession, model)
    return add_columns(docs, [F.col(text_column)], lambda: _scorer(sent_model()),
                       "score double, passages array<struct<start:int,end:int,weight:double>>")
