"""Bounded training samples, and term counts per class, for the text classifiers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Counted terms that a task holds before it hands them on.
HELD_TERMS = 500_000


def sampled_texts(docs: DataFrame, classes: DataFrame, most: int) -> DataFrame:
    """Texts (``label``, ``text``) of at most ``most`` documents of each class.

    ``docs`` has the columns doc_id and text, ``classes`` doc_id and label (a string).
    Documents are chosen by a hash of their ids, so the sample is the same in each run.
    It is small enough to be sent to all tasks as ids, so texts are not shuffled.
    Nulls are left out.
    """
    place = F.xxhash64("doc_id")
    order = Window.partitionBy("label").orderBy(place, "doc_id")
    classes = classes.dropna().distinct()
    # Twice as many as needed, and some, go into the ranking, so it never sees a whole class.
    sizes = classes.groupBy("label").agg(F.count("*").alias("_size"))
    likely = (place.cast("double") / 2.0 ** 64 + 0.5) * F.col("_size") <= 2 * most + 100
    chosen = (classes.join(F.broadcast(sizes), "label").filter(likely).drop("_size")
              .withColumn("_rank", F.row_number().over(order))
              .filter(F.col("_rank") <= most).drop("_rank"))
    return (docs.filter("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("label", "text"))


def count_terms(texts: DataFrame, terms: Callable[[str], Iterable[str]]) -> DataFrame:
    """How often each class (``label``) has each ``term``: the column ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flushed() -> pa.RecordBatch:
            rows = [(label, term, n) for label, own in counts.items() for term, n in own.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int64()))],
                names=["label", "term", "n"])

        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts.setdefault(label, Counter()).update(terms(text))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield flushed()
        if any(counts.values()):
            yield flushed()

    return (texts.select("label", "text").mapInArrow(run, "label string, term string, n long")
            .groupBy("label", "term").agg(F.sum("n").alias("n")))
