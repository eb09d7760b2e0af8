"""Vector searches against computing every score."""

import numpy as np
from pyspark.sql import functions as F

from pricelake.llm import bit_sliced_index, permutation_index, queries


def vectors(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(900, 16)).astype(np.float32)
    rows[100:160] = rows[100]  # ties
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [None] + [1.0] * 15), (2300, [float("nan")] * 16), (None, [1.0] * 16)]
    table = [(i, [float(x) for x in row]) for i, row in enumerate(rows)] + odd
    return rows.astype(np.float64), spark.createDataFrame(table, "vec_id long, embedding array<float>")


def test_top_scores_are_exact(spark):
    rows, table = vectors(spark)
    whole = np.floor(rows * 1024).astype(np.int64)
    got = bit_sliced_index.top_scores(table, F.col("id") % 100 == 0).where("query_id < 2000").toPandas()
    for query, found in got.sort_values("rank").groupby("query_id"):
        score = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(900), -score)) if i != query and i < 900]
        best = found[found["vec_id"] < 900]["vec_id"].tolist()
        assert best == order[: len(best)] and len(best) >= 9
    assert bit_sliced_index.top_scores(table.limit(0), F.lit(True)).count() == 0


def test_recall_of_nearest_neighbours(spark):
    rows, table = vectors(spark)
    got = permutation_index.nearest_neighbours(table, F.col("id") % 20 == 0).toPandas()
    assert got["query_id"].nunique() == 45 and got["vec_id"].max() < 900
    recall = []
    for query, found in got.groupby("query_id"):
        score = (rows * rows[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(900), -score)) if i != query][:20]
        recall.append(len(set(order) & set(found["vec_id"])) / 20)
    assert np.mean(recall) >= 0.9


def test_recall_on_a_table_of_a_few_thousand(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").toPandas().sort_values("vec_id")
    ids, rows = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(np.float64)
    recall = []
    for query, found in queries.similar_vectors(spark, sf01).toPandas().groupby("query_id"):
        score = (rows * rows[ids == query]).sum(axis=1)
        order = [i for i in ids[np.lexsort((ids, -score))] if i != query][:20]
        recall.append(len(set(order) & set(found["vec_id"])) / 20)
    assert np.mean(recall) >= 0.9
