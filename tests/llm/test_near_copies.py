"""Large groups of near copies, of which many are a little too different to be linked."""

import random

from railspark.llm import near_duplicates as module


def test_comparisons_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    draw = random.Random(4)
    # Made-up words: one text, and copies of it with up to seven words replaced or left out.
    base = [f"w{i}" for i in range(150)]
    rows = [(0, base)]
    for i in range(1, 300):
        words = list(base)
        for at in draw.sample(range(150), draw.randint(1, 7)):
            words[at] = draw.choice(["", f"x{draw.random()}"])
        rows.append((i, [w for w in words if w]))
    sets = [{tuple(words[j:j + 5]) for j in range(len(words) - 4)} for _, words in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]

    compared, confirmed = [], module._confirmed

    def counted(pairs, texts, share):
        compared.append(pairs.count())
        return confirmed(pairs, texts, share)

    monkeypatch.setattr(module, "_confirmed", counted)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in module.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) > 50
    assert compared[-1] < len(rows)
