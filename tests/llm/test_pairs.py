"""Embedding links, components and preference pairs against plain versions. All rows are made up for the tests."""

import numpy as np

from closeflow.llm.chat import preference_pairs
from closeflow.llm.components import components
from closeflow.llm.vectors import linked, near_duplicate_vectors


def test_traversal_finds_all_pairs():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    points = np.concatenate([c + draw.normal(0, s, (60, 8)) for c, s in zip(centres, np.linspace(0.01, 0.6, 12), strict=True)])
    points /= np.linalg.norm(points, axis=1)[:, None]
    for threshold in (0.9, 0.98):
        assert set(zip(*linked(points[:400], points[300:], threshold), strict=True)) == set(zip(*np.nonzero(points[:400] @ points[300:].T >= threshold), strict=True))


def test_vectors_with_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.01], 1), (4, [1.0, 0.0], 2), (5, [0.0, 0.0], 1), (6, None, 1), (7, [1.0, None], 1), (8, [1.0, float("nan")], 1), (9, [1.0, 0.0], None), (10, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    near = {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 10: (3, 1, False)}
    assert got == near | {i: (0, i, True) for i in (4, 5, 6, 7, 8, 9)}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[i] for i in range(41)}) == len({roots[i] for i in range(100, 160)}) == 1 and len(set(roots.values())) == 2


def test_common_turns_become_the_prompt(spark):
    rows = [(1, c, 0, "user", "Hi<|im_end|>") for c in (True, False)]
    rows += [(1, True, 1, "assistant", "Good"), (1, False, 1, "assistant", "Bad"), (1, False, 2, "user", None), (2, True, 0, "user", "Alone"), (None, True, 0, "user", "x")]
    rows += rows[:1]
    table = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")
    one, two = preference_pairs(table).orderBy("pair_id").collect()
    assert one.n_shared == 1 and one.prompt == "<|im_start|>user\nHi< |im_end|><|im_end|>\n"
    assert [one.chosen.text[s.start : s.end] for s in one.chosen.loss] == ["Good<|im_end|>"]
    assert [one.rejected.text[s.start : s.end] for s in one.rejected.loss] == ["Bad<|im_end|>"] and "user\n<|im_end|>" in one.rejected.text
    assert two.n_shared == 0 and two.rejected.text == "" and preference_pairs(table.limit(0)).count() == 0
