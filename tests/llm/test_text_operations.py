"""Text operations against brute force, on small made-up rows that include odd ones."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railspark.llm import bpe
from railspark.llm.chat import chat_examples, conversation_digests, parsed_turns
from railspark.llm.components import connected_components
from railspark.llm.decontamination import benchmark_hits
from railspark.llm.hamming import nearest_codes, sign_code
from railspark.llm.language import fit_languages, identify_language, words
from railspark.llm.line_dedup import drop_repeated_lines
from railspark.llm.near_duplicates import near_duplicates
from railspark.llm.repeats import cut_repeated_passages
from railspark.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from railspark.llm.url_rules import ALLOW, BLOCK, HostRule, judge_urls

draw = random.Random(5)
SYLLABLES = ["ka", "lo", "mi", "ter", "van", "su", "Re", "né", "ost"]


def sentence(n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


# Made-up texts: copies, near copies, shared passages, and odd rows.
BASE = [sentence(n) for n in (3, 12, 40, 60, 80, 200)]
PASSAGE = sentence(30)
TEXTS = [*BASE, BASE[3], BASE[4] + " end", "new " + BASE[5], BASE[2].upper(), PASSAGE,
         f"{sentence(9)}\n{PASSAGE}\n{sentence(9)}", f"  {PASSAGE}\t\nshort\nshort", "short",
         None, "", " \n\t", "é" * 30, "one two three", "ONE two  three", "a" * 200 + "\n" + "ab" * 100,
         sentence(30_000)]
ROWS = [(i, text) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3]), (3, TEXTS[3]), (None, PASSAGE)]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with extra columns whose names operations use themselves."""
    rows = [(*row, i, None) for i, row in enumerate(ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, _of int, component string")


def order(doc_id):
    return (doc_id is None, doc_id or 0)


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = [min((ROWS[j][0] for j in range(len(ROWS)) if group[j] == g and ROWS[j][0] is not None),
                    default=None) for g in group]
    expected = [(ROWS[i][0], len(sets[i]), smallest[i]) for i in range(len(ROWS))]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (101, 100), (7, 7)],
                                  "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_lines_stay_in_the_first_document(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    first = {}
    for doc_id, text in ROWS:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), order(None)), order(doc_id))
    expected = []
    for doc_id, text in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == order(doc_id)]
        expected.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    result = drop_repeated_lines(docs)
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in result.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_repeated_passages_are_cut(docs):
    texts = [(order(i), (text or "").encode()[:4000]) for i, text in ROWS]
    expected = []
    for own, data in texts:
        earlier = {other[i:i + 50] for doc, other in texts if doc < own for i in range(len(other) - 49)}
        gone = {j for i in range(len(data) - 49) if data[i:i + 50] in earlier for j in range(i, i + 50)}
        expected.append((len(data), bytes(b for i, b in enumerate(data) if i not in gone)))
    short = docs.withColumn("text", F.substring(F.col("text").cast("binary"), 1, 4000))
    got = [(r.n_bytes, bytes(r.kept)) for r in cut_repeated_passages(short).collect()]
    assert sorted(got) == sorted(expected)


def test_benchmark_windows_are_found(spark, docs):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, " ".join(PASSAGE.split()[4:20])), (2, "one TWO"), (3, None), (4, "?!"), (10, BASE[5]),
             (1, "one TWO"), (None, BASE[4])]
    windows = {}
    for item, text in items:
        found = split(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size and item is not None else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(str(item))
    expected = []
    for doc_id, text in ROWS:
        found, hit, hits = split(text), set(), set()
        for size in (2, 10):
            for i in range(len(found) - size + 1):
                if (window := tuple(found[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    hits |= windows[window]
        expected.append((doc_id, len(found), len(hit), sorted(hits)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"])
           for r in benchmark_hits(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_tokens_are_those_of_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    extra = ["a   b", "\n \n b", "it's <|endoftext|> x<|endoftext|>", "\x1c　 ٣½ 漢字 🎉", " " * 70]
    spark = docs.sparkSession
    texts = docs.select("text").union(spark.createDataFrame([(x,) for x in extra], "text string"))
    definition = bpe.read_definition(spark, path)
    for row in bpe.decode(bpe.encode(texts, definition), definition).collect():
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_chat_examples_read_back(spark):
    # These conversations are made up for the test.
    control = "\\b <assistant> \\### </turn> ok\\"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "user", None),
            (1, 3, "assistant", ""), (1, 4, "us<er>", "é"), (2, 0, None, "x"), (2, 0, None, "x"),
            (None, 5, "assistant", "later"), (None, None, "assistant", "sooner")]
    examples = chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.filter("conv_id = 1").count() == 3
    turns = {(r.conv_id, r.example): [tuple(x) for x in r.turns] for r in examples.select(
        "conv_id", "example", parsed_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns[1, 1] == [("user", control), ("assistant", control)]
    assert turns[1, 3][2:] == [("user", ""), ("assistant", ""), ("us<er>", "é")]
    assert turns[None, 2] == [("assistant", "sooner"), ("assistant", "later")]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(examples).collect()}
    assert digests == {1: (5, len(control)), 2: (2, 0), None: (2, 11)}


def test_nearest_codes_match_brute_force(spark):
    codes = {i: draw.getrandbits(64) - 2**63 for i in range(150)}
    codes |= {i: codes[3] for i in range(150, 180)} | {180: codes[3] ^ 1, 181: -1, 182: 0}
    rows = [*codes.items(), (5, codes[5]), (None, 1), (200, None)]
    table = spark.createDataFrame(rows, "id long, code long")
    got = [tuple(r) for r in nearest_codes(table, table.filter("id % 50 = 0"), k=5).collect()]
    expected = []
    for query in (i for i in codes if i % 50 == 0):
        near = sorted((((codes[query] ^ c) & (2**64 - 1)).bit_count(), i) for i, c in codes.items() if i != query)
        expected += [(query, n + 1, i, distance) for n, (distance, i) in enumerate(near[:5])]
    assert sorted(got) == sorted(expected)
    vectors = spark.createDataFrame([([-1.0, 1.0] * 32,), ([],), (None,)], "v array<double>")
    assert [r[0] for r in vectors.select(sign_code(F.col("v"))).collect()] == [0x5555555555555555, None, None]


def test_urls_follow_curated_then_mined_rules(spark):
    rules = [HostRule(BLOCK, "net", "/"), HostRule(ALLOW, "good.net", "/en/")]
    urls = ["http://A.net/shop/1", "https://x.good.net/en/1?q=1", "ftp://planet/", "http://net", None, "junk"]
    urls += [f"http://h{i}.net/shop/{i}" for i in range(9)] + ["http://new.org/shop/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got["http://A.net/shop/1"] == ("a.net", "/shop/1", "net/", BLOCK)
    assert got["https://x.good.net/en/1?q=1"] == ("x.good.net", "/en/1", "good.net/en/", ALLOW)
    assert got[None] == got["junk"] == ("", "", None, ALLOW)
    assert got["http://net"][2] is None
    assert got["http://new.org/shop/7"] == ("new.org", "/shop/7", None, BLOCK)


def test_maximal_segments():
    assert maximal_segments([(0, 2.0), (1, 2.0), (50, 1.0)], -0.1) == [(0, 1, 4.0), (50, 50, pytest.approx(1.0))]
    assert maximal_segments([(0, 2.0), (3, 3.0)], -0.5) == [(0, 3, pytest.approx(4.0))]


def test_maximal_segments_match_trying_all_spans():
    def longest_first(values, start):
        """The best span of ``values``, then those of what is left on both sides."""
        spans = [(sum(values[i:j]), i - j, i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
        best = max(spans, default=(0,))
        if best[0] <= 0:
            return []
        total, _, i, j = max(s for s in spans if s[0] == best[0])
        return longest_first(values[:i], start) + [(start + i, start + j - 1, total)] + longest_first(values[j:], start + j)

    for _ in range(200):
        values = [draw.choice([-1.0, -1.0, 0.7, 1.31, 2.13, 0.19 + draw.random()]) for _ in range(draw.randint(0, 14))]
        got = maximal_segments([(i, v) for i, v in enumerate(values) if v > 0], -1.0)
        assert [(a, b, pytest.approx(s)) for a, b, s in longest_first(values, 0)] == got


def test_segments_take_linear_time():
    # Rising sums make each new segment look at all earlier ones, unless they are skipped.
    maximal_segments([(3 * i, 1.0) for i in range(300_000)], -0.6)
    maximal_segments([(3 * i, 1.0) for i in range(300_000)], -0.4)


def test_numbers_are_no_letters():
    assert words("x² ½ Ⅷ 3 _ Éa") == ["x", "éa"]


def test_held_out_toxicity_and_language(spark):
    # Both the languages and the rude words are made up for the test.
    first, second = ([a + b for a in x for b in y] for x, y in (
        (["th", "wi", "ou", "sh", "er", "st", "ing", "an"], ["e", "ed", "ly", "ough", "y", "ow", "at", "on"]),
        (["sch", "ein", "ge", "ver", "be", "zu", "pf", "au"], ["en", "ung", "keit", "lich", "er", "heit", "te", "um"])))

    def text(i):
        rude = " zorgfuk you blirtna" if i % 4 == 0 else ""
        return (" ".join(draw.choices(first, k=40)) + rude, "xx") if i % 2 == 0 \
            else (" ".join(draw.choices(second, k=40)), "yy")

    rows = [(i, *text(i)) for i in range(200)] + [(200, None, "xx"), (201, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    train = docs.filter("doc_id < 120")
    model = fit_toxicity(train, train.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(120, 200))
    assert scores[200] < 0.7 and scores[201] < 0.7
    languages = fit_languages(train, train.select("doc_id", F.col("lang").alias("label")))
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, languages).collect()}
    assert all(found[i] == rows[i][2] for i in range(120, 200))
    assert found[200] == found[201] == "und"


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, extra int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    codes = spark.createDataFrame([], "id long, code long")
    results = [near_duplicates(docs), drop_repeated_lines(docs), cut_repeated_passages(docs),
               benchmark_hits(docs, benchmark), score_toxicity(docs, fit_toxicity(docs, labels)),
               identify_language(docs, fit_languages(docs, docs.select("doc_id", F.lit("x").alias("label")))),
               nearest_codes(codes, codes)]
    assert [r.count() for r in results] == [0] * len(results)
