import random

import pytest
from tidewater.operators.skew import SkewSettings

TINY = SkewSettings(hot_rows=3, max_hot_keys=5, rows_per_salt=2, max_salts=4)

# Songs made up for the test.  The first three share tags 2 to 9: pairs of 9/10, 9/11 and 8/11.
# "Gravel" has 6 of the first song's 10 tags.  "Wool" is 4/5 and 3/4 like the two after it, which are 3/5 alike.
CATALOGUE = [
    (0, "Tin Lanterns", range(1, 11)),
    (1, "Ferry Lights", range(1, 10)),
    (2, "October Desk", range(2, 12)),
    (3, "Gravel", range(5, 11)),
    (4, "Wool", range(20, 24)),
    (5, "Nine Kettles", range(20, 25)),
    (6, "Harbour Clock", range(20, 23)),
]


def _items(spark, rows):
    data = [(i, t, a, sorted({f"tag{x}" for x in tags})) for i, t, a, tags in rows]
    return spark.createDataFrame(data, "id long, title string, artist string, tags array<string>")


def _brute(rows, t, include_same):
    sets = {i: {f"tag{x}" for x in tags} for i, _, _, tags in rows}
    ident = {i: (ti, a) for i, ti, a, _ in rows}
    out = {}
    for a in sets:
        for b in sets:
            c, u = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if u and c > u * t:
                if include_same or (a != b and ident[a] != ident[b]):
                    out[(a, b)] = c / u
    return out


def test_pic_separates_planted_clusters(spark):
    from pyspark.ml.clustering import PowerIterationClustering

    edges = []
    for block in range(2):
        ids = range(block * 10, block * 10 + 10)
        edges += [(a, b, 1.0) for a in ids for b in ids if a < b]
    edges.append((0, 10, 0.01))
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    pic = PowerIterationClustering(k=2, maxIter=30, weightCol="weight")
    got = {r.id: r.cluster for r in pic.assignClusters(df).collect()}
    assert len({got[i] for i in range(10)}) == 1 and len({got[i] for i in range(10, 20)}) == 1
    assert got[0] != got[10]
