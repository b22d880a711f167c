"""Vectors, mixtures, lines and components, on small rows made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from granary.llm import embeddings, lines, mixing
from granary.llm.common import connected_components, stash


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(300, 340)] + [(5, 5), (None, 3), (340, 339)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    expected = {i: 100 for i in range(101, 161)} | {k: 7 for k in range(300, 341)}
    assert got == expected


def test_vector_links_equal_all_pairs(spark):
    r = np.random.default_rng(3)
    centre = r.normal(size=(6, 16))
    x = centre[r.integers(0, 6, 150)] + r.normal(size=(150, 16)) * 0.25
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None),
             (904, [None] * 16, 0), (905, [1.0], 0), (906, rows[0][1], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {i: 0 for i, *_ in rows}
    near = []
    good = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 900 or i == 906]
    for i, v, k in good:
        for j, w, m in good:
            if i < j and k == m and v @ w >= 0.93:
                near.append((i, j))
                links[i] += 1
                links[j] += 1
    group = {i: i for i in links}
    for _ in links:
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    assert near
    for task_rows in (8192, 20):
        got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.close_vectors(frame, task_rows=task_rows).collect()}
        assert got == {i: (links[i], group[i]) for i in links}
    assert embeddings.close_vectors(frame.limit(0)).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000), (None, "w", 5)],
                                   "top string, leaf string, room long")
    got = {r.leaf: r.target for r in mixing.allot(leaves, ["top", "leaf"], 305.0).collect()}
    # The NULL branch uses 5 of its 101.7, which the two others share; x uses 10 and y takes the rest of branch a.
    assert got == {"x": 10.0, "y": 140.0, "z": 150.0, "w": 5.0}
    weights = spark.createDataFrame([("a", 3.0)], "top string, weight double")
    got = {r.leaf: r.target for r in mixing.allot(leaves, ["top", "leaf"], 405.0, weights).collect()}
    assert got == {"x": 10.0, "y": 290.0, "z": 100.0, "w": 5.0}


def test_mixture_meets_its_targets(spark):
    r = random.Random(2)
    rows = [(i, " ".join(["w"] * r.randint(1, 9)), r.choice(["s", "s", "s", "t"]), "q") for i in range(800)]
    rows += [(900, None, "t", "q"), (901, "", None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")
    used = mixing.mix(docs, {"source": F.col("source")}, share=1.0, epochs=2)
    total = sum(len((t or "").split()) for _, t, *_ in rows)
    size = {s: sum(len(t.split()) for _, t, k, _ in rows if k == s and t) for s in "st"}
    got = {r["s"]: (r["n"], r["e"]) for r in used.groupBy(F.col("row.source").alias("s")).agg(
        F.sum("tokens").alias("n"), F.max("epoch").alias("e")).collect()}
    small = min(2 * size["t"], total / 2)
    assert small - 9 < got["t"][0] <= small and got["t"][1] == 1
    assert total - small - 9 < got["s"][0] <= total - small and got["s"][1] == 0
    assert used.groupBy("row.doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}).count() == 0


def test_epochs_may_end_before_the_first_document(spark):
    # With so many rows the lowest slice of the order is taken.
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"),
                                     F.when(F.col("id") < 25000, "s").otherwise("t").alias("source"))
    one = mixing.mix(docs, {"all": F.lit("x")}, share=1.0, epochs=4)
    assert one.agg(F.count("*"), F.max("epoch")).first() == (30000, 0)
    weights = spark.createDataFrame([("s", 0.0)], "source string, weight double")
    used = mixing.mix(docs, {"source": F.col("source")}, share=0.1, weights=weights)
    assert [tuple(r) for r in used.groupBy("row.source").count().collect()] == [("t", 3000)]


def test_near_lines_are_kept_once(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    long = [word() for _ in range(200)]
    changed = [*long[:100], word(), *long[101:]]
    other = " ".join(word() for _ in range(200))
    docs = [(1, f"{' '.join(long)}\n\n{other}"), (2, f"new\n{' '.join(changed)}\nNEW "), (3, None), (4, other.upper())]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in lines.remove_near_lines(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: (3, 0, docs[0][1]), 2: (3, 2, "new"), 3: (1, 0, ""), 4: (1, 1, "")}
    assert lines.remove_near_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_groups_of_near_lines_stay_whole_and_apart(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    bases = [[word() for _ in range(150)] for _ in range(2)]
    texts = []
    for i in range(120):
        copy = list(bases[i % 2])
        copy[r.randrange(150)] = word()
        texts.append(" ".join(copy))
    # Table rows have only their bars in common.
    texts += [" | ".join(word() for _ in range(9)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {x.doc_id for x in lines.remove_near_lines(docs).where("n_removed = 1").collect()}
    assert not removed & {0, 1, *range(120, 180)}
    assert len(removed) >= 110


def test_no_near_line_is_missed(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    texts, near = [], set()
    for k in range(600):
        line = [word() for _ in range(r.randint(5, 40))]
        copy, spare = list(line), len(line) // 5
        edits = spare + k % 2  # one more than allowed in every other copy
        for at in r.sample(range(len(line)), edits):
            copy[at] = word()
        if k % 2 == 0:
            near.add(len(texts) + 1)
            if k % 4 == 0:  # a word put in instead of one replaced
                copy = list(line)
                copy.insert(r.randrange(len(line)), word())
        texts += [" ".join(line), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {x.doc_id for x in lines.remove_near_lines(docs).where("n_removed = 1").collect()} == near


def test_lines_that_share_only_common_words_share_no_key(spark):
    r = random.Random(9)
    common = ["".join(r.choice("abcdefgh") for _ in range(3)) for _ in range(20)]
    texts = [" ".join([*r.choices(common, k=7), *(f"only{i}x{k}" for k in range(8))]) for i in range(400)]
    table = lines.line_table(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    keys = table.select("same", F.explode(lines._keys(F.col("words"), lines._word_counts(table), 0.8)).alias("key"))
    assert keys.count() == 400 * 7
    assert keys.groupBy("key").count().where("count > 1").count() == 0


def test_lines_to_compare_are_read_without_shuffling_texts(spark, monkeypatch):
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stash(df, name)
    monkeypatch.setattr(lines, "stash", noted)
    docs = spark.createDataFrame([(i, f"one two three four five six seven eight nine {i}") for i in range(5)], "doc_id long, text string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert lines.remove_near_lines(docs).where("n_removed = 1").count() == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "SortMergeJoin" not in plans["near-texts"]


def test_very_long_lines(spark):
    long = "word " * 100_000
    docs = spark.createDataFrame([(1, long), (2, long), (3, "word")], "doc_id long, text string")
    assert {x.doc_id: x.n_removed for x in lines.remove_near_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}
