"""Chat formatting and source mixing on small rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest

from panelspark.llm.mixing import mix_sources
from panelspark.llm.snapshots import format_chats


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
        (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "bye"), (2, 2, "user", "bye"),
        (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye"),
        (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (5, 0, None, None), (6, None, "user", "<|im_end|>"), (6, 0, "user", "x"),
    ]
    df = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn long, role string, text string, low string")
    found = {r.conv_id: r for r in format_chats(df).collect()}
    assert {key: (r.n_turns, r.n_copies) for key, r in found.items()} == {2: (3, 2), 4: (2, 1), 5: (1, 1), 6: (2, 1)}
    assert found[4].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert found[5].text == "<|im_start|>unknown\n<|im_end|>\n"
    assert found[6].text.count("<|im_end|>") == 2
    assert not format_chats(df.limit(0)).count()


@pytest.mark.parametrize("hot", [300, 3000])
def test_mix_meets_its_targets(spark, hot):
    rows = [(i, "hot" if i < hot else f"s{i % 3}" if i % 4 else None, "w " * (1 + i * 37 % 90)) for i in range(hot + 600)]
    rows += [(10**6, "s0", None), (10**6 + 1, "s0", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("hot", 1.0), ("s0", 5.0), ("s1", 2.0), ("s2", 1.0), (None, 3.0)], "source string, weight double")
    mix = mix_sources(docs, weights).collect()
    source = {key: name for key, name, _ in rows}
    size, target, taken = defaultdict(int), {}, defaultdict(int)
    for row in mix:
        name = source[row.doc_id]
        size[name], target[name], taken[name] = size[name] + row.size, row.target, taken[name] + row.taken
        assert row.taken == row.copies * row.size <= 2 * row.size
    total = 1.5 * sum(size.values())
    free, share = dict(weights.collect()), {}
    while True:  # share again what full sources cannot take
        level = (total - sum(share.values())) / sum(free.values())
        full = [name for name in free if level * free[name] > 2 * size[name]]
        if not full:
            break
        share |= {name: 2 * size[name] for name in full}
        free = {name: weight for name, weight in free.items() if name not in full}
    share |= {name: level * weight for name, weight in free.items()}
    assert len(mix) == len(rows) and target == pytest.approx(share)
    for name in share:
        assert abs(taken[name] - share[name]) <= 0.02 * share[name] + 90
    assert sorted(mix) == sorted(mix_sources(docs.repartition(7), weights).collect())
