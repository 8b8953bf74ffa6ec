import math

import numpy as np
from pyspark.sql import functions as F

from costlens.llm.neighbours import nearest


def brute(rows, k):
    out = []
    sound = [(i, np.array(v, float)) for i, v in rows if v is not None and len(v) == 8 and None not in v]
    sound = [(i, v) for i, v in sound if np.isfinite(v).all() and v.any()]
    for i, q in sound:
        if i % 10 == 0:
            scores = [(-round(float(v @ q) / math.sqrt(v @ v) / math.sqrt(q @ q), 12), j) for j, v in sound if j != i]
            out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(sorted(scores)[:k])]
    return out


def test_equals_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=8).round(3).tolist()) for i in range(300)]
    rows += [(i, [1.0] + [0.0] * 7) for i in range(300, 340)]  # one vector many times
    rows += [(400, None), (410, [0.0] * 8), (420, [float("nan")] + [1.0] * 7), (430, [None] + [1.0] * 7),
             (440, [float("inf")] + [1.0] * 7), (450, [1.0, 2.0]), (460, [1e-30] * 8), (470, [1e30] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    found = nearest(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    want = brute(rows, 5)
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [w[:3] for w in want]
    assert max(abs(r.score - w[3]) for r, w in zip(found, want)) < 1e-11


def test_repeated_rows_count_once(spark):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=8).round(2).tolist()) for i in range(40)]
    rows += [rows[0]] * 3 + [rows[7]] * 9 + [(50 + i, rows[7][1]) for i in range(3)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    want = brute(list({i: (i, v) for i, v in rows}.values()), 5)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [w[:3] for w in want]


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest(table.where("vec_id > 5"), F.lit(True)).collect() == []
