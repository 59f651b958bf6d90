"""The filters of repeated lines: what they know, and the memory they take."""

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa

from railspark.llm import line_dedup as module


def _filled(texts):
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["text"])
    return [row for part in module._fill(iter([batch])) for row in part.to_pylist()]


def test_filters_take_one_bit_a_place():
    tracemalloc.start()
    rows = _filled([b"a line of the first text", None])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows and most < 3 * (1 << module.FILTER_BITS) // 8


def test_second_filter_knows_only_lines_of_two_texts():
    rows = _filled([b"in both texts\nonly in the first", b"In both texts \nonly in the second"])
    ones = {name: sum(int(np.unpackbits(np.frombuffer(zlib.decompress(row[name]), np.uint8)).sum()) for row in rows)
            for name in ("once", "twice")}
    assert ones == {"once": 6, "twice": 2}
