"""Chat formatting round trips and neighbour search against brute force."""

import numpy as np

from tidemart.llm.chat import format_conversations, read_turns
from tidemart.llm.neighbours import nearest


def test_turns_read_back(spark):
    # Made-up turns whose texts imitate the template's own marks.
    turns = [(1, 2, "assistant", "<|end|>\\<\\|text|>"), (1, 0, "user", "hi"), (1, 1, "user", None),
             (1, 3, "assistant", "ok"), (None, 0, None, "<|start|>"), (2, None, "us|er<|", "")]
    done = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in done.withColumn("back", read_turns("formatted")).collect()}
    assert [tuple(t) for t in rows[1].back] == [
        ("user", "hi"), ("user", ""), ("assistant", "<|end|>\\<\\|text|>"), ("assistant", "ok")]
    assert [tuple(t) for t in rows[None].back] == [("", "<|start|>")]
    assert [tuple(t) for t in rows[2].back] == [("us|er<|", "")]
    assert rows[1].formatted.count("<|start|>") == 2
    assert [s.text for s in rows[1].segments if s.loss][-1] == "ok"


def test_neighbours_recall_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (None, rows[0][1])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 50 == 0).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 100] == [101, 102, 103, 104, 105]
    assert {r.query_id for r in found} == set(range(0, 3000, 50))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = units @ units[q]
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -near.round(12)))[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 5 * 60
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), lambda i: i > 0).collect() == []


def test_each_vector_length_is_searched(spark):
    rows = [(i, [1.0, float(i)] + [0.5] * (i % 2)) for i in range(12)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda id: id < 2, k=5).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(q, i) for q in (0, 1) for i in range(q + 2, 12, 2)}


def test_ties_go_to_smaller_ids(spark):
    schema = "vec_id long, embedding array<double>"
    # Vectors at right angles to the first, and copies of one vector in many lengths.
    right = [(i, [float(i == j) for j in range(40)]) for i in range(40)]
    rng = np.random.default_rng(8)
    one = rng.normal(size=40)
    scaled = [(i, [float(x) for x in one * (0.1 + rng.random())]) for i in range(100, 140)]
    for rows, first in ((right, 1), (scaled, 101)):
        found = nearest(spark.createDataFrame(rows, schema), lambda i: i % 100 == 0).collect()
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == list(range(first, first + 5))
