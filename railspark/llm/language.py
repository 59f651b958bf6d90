"""Language identification: known words first, then ever shorter character n-grams.

A word that the training texts have is scored by the logarithm of its frequency in each
language.  An unseen word is scored by its longest n-grams that known words have, from
five characters down to one.  The language with the highest sum over the text wins, and
the sums give its probability.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.arrow import add_columns, sent
from railspark.llm.labelled import count_terms, sampled_texts
from railspark.llm.words import hashed

UNDETERMINED = "und"
# The model is learnt from at most so many texts of a language.
MOST_TEXTS = 2000
LONGEST_GRAM = 5
REMEMBERED_WORDS = 300_000
# New words that are scored together, which bounds the memory for their n-grams.
WORDS_AT_ONCE = 10_000

_letters = regex.compile(r"\p{L}+").findall


def words(text: str) -> list[str]:
    """Runs of letters of any script, in lower case."""
    return _letters(text.lower())


def grams(word: str, length: int) -> list[str]:
    """The n-grams of a word with its two ends marked."""
    marked = f" {word} "
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


class TermScores:
    """The log frequency of each term in each language, with half a count if unseen.

    Terms are kept as sorted 64-bit hashes, since every task holds the whole table.
    """

    def __init__(self, counts: dict[str, Counter], languages: list[str]):
        totals = np.log([sum(counts[x].values()) + 1.0 for x in languages])
        terms = list(set().union(*counts.values()))
        hashes = hashed([t.encode() for t in terms])
        order = hashes.argsort()
        table = np.log([[counts[x][t] or 0.5 for x in languages] for t in terms]) - totals
        self.hashes, self.scores = hashes[order], table[order].astype(np.float32)

    def find(self, terms: list[str]) -> np.ndarray:
        """The row of each term in ``scores``, -1 if it has none."""
        hashes = hashed([t.encode() for t in terms])
        rows = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[rows] == hashes, rows, -1)


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, counts: dict[str, Counter]):
        counts = {language: own for language, own in counts.items() if own}
        self.languages = sorted(counts)
        if not counts:
            return
        self.words = TermScores(counts, self.languages)
        self.grams = {}
        for length in range(1, LONGEST_GRAM + 1):
            found = defaultdict(Counter)
            for language, own in counts.items():
                for word in own:
                    found[language].update(grams(word, length))
            if any(found.values()):
                self.grams[length] = TermScores(found, self.languages)

    def of_words(self, words: list[str]) -> np.ndarray:
        """The score of each word in each language, one row per word."""
        rows = self.words.find(words)
        scores = self.words.scores[rows]
        unseen = np.flatnonzero(rows < 0).tolist()
        scores[unseen] = 0
        for length, known_grams in sorted(self.grams.items(), reverse=True):
            parts = [grams(words[i], length) for i in unseen]
            rows = known_grams.find([g for part in parts for g in part])
            ends = np.cumsum([len(part) for part in parts], dtype=np.int64).tolist()
            left = []
            for i, start, end in zip(unseen, [0, *ends], ends):
                known = rows[start:end]
                known = known[known >= 0]
                if len(known):
                    scores[i] = known_grams.scores[known].mean(axis=0)
                else:
                    left.append(i)
            unseen = left
        return scores


def fit_languages(docs: DataFrame, languages: DataFrame, most_texts: int = MOST_TEXTS) -> LanguageModel:
    """Learn from texts (doc_id, text) and their languages (doc_id, label).

    At most ``most_texts`` texts a language are used, and all of their words.
    """
    counts = count_terms(sampled_texts(docs, languages, most_texts), words)
    found = defaultdict(Counter)
    for row in counts.select("label", "term", "n").toLocalIterator():
        found[row.label][row.term] = row.n
    return LanguageModel(found)


def _predictor(model: LanguageModel):
    places: dict[str, int] = {}
    scores = np.zeros((REMEMBERED_WORDS, len(model.languages)), np.float32)

    def predict(text: str | None) -> tuple[str, float]:
        found = words(text or "")
        if not found or not model.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(model.languages))
        for start in range(0, len(found), REMEMBERED_WORDS // 2):
            part = found[start:start + REMEMBERED_WORDS // 2]
            if len(places) + len(part) > REMEMBERED_WORDS:
                places.clear()
            new = list(set(part).difference(places))
            for at in range(0, len(new), WORDS_AT_ONCE):
                some = new[at:at + WORDS_AT_ONCE]
                scores[len(places):len(places) + len(some)] = model.of_words(some)
                places.update(zip(some, range(len(places), len(places) + len(some))))
            rows = np.fromiter(map(places.__getitem__, part), np.int64, len(part))
            total += scores[rows].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return model.languages[best], float(1 / np.exp(total - total[best]).sum())
    return predict


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language, and its probability ``score``.

    Texts that are null or have no letters get ``und`` and 0, and so do all texts if the
    model has learnt no language.  The new columns replace those of the same name; all
    others stay.
    """
    sent_model = sent(docs.sparkSession, model)
    return add_columns(docs, [F.col(text_column)], lambda: _predictor(sent_model()),
                       "lang_pred string, score double")
