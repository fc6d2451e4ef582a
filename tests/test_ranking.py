import pandas as pd
from pyspark.sql import functions as F

from carelake.functions.ranking import competition_rank, running_totals, top_ranks


def test_competition_rank_matches_pandas(spark):
    vals = [5, 3, 3, 9, None, 1, 9, 9, 0, 3] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int").repartition(5)
    got = competition_rank(df, "v", descending=True).toPandas().sort_values("id")
    s = pd.Series(vals, dtype="float")
    want = s.rank(method="min", ascending=False, na_option="bottom").astype(int).tolist()
    assert got["rank"].tolist() == want


def test_running_totals_independent_of_partitioning(spark):
    rows = [(i % 3, i, i * 2) for i in range(200)]
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "g int, k int, x int").repartition(parts)
        out = running_totals(df, "k", ["x"], partition_cols=["g"], num_partitions=4).toPandas()
        for g, grp in out.groupby("g"):
            grp = grp.sort_values("k")
            assert grp.run_x.tolist() == grp.x.cumsum().tolist()


def test_top_ranks_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", 2)], "p string, n int")
    assert sorted(r.p for r in top_ranks(df, "n", 3).collect()) == ["a", "b", "c"]
    assert sorted(r.p for r in top_ranks(df, "n", 2).collect()) == ["a", "b"]
