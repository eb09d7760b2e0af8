"""Source factors against a least-squares fit with one unknown per cell, on made-up prices."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.operators.source_bias import source_biases

QUOTES = "coin_id string, vs_currency string, price decimal(20,10), source_name string, source_timestamp timestamp_ntz"


def plain_fit(quotes):
    names, cells = sorted({q[3] for q in quotes}), sorted({(q[0], q[1], q[4].date()) for q in quotes})
    matrix = np.zeros((len(quotes), len(names) + len(cells)))
    for row, (coin, currency, _, source, ts) in enumerate(quotes):
        matrix[row, [names.index(source), len(names) + cells.index((coin, currency, ts.date()))]] = 1
    offsets = np.linalg.lstsq(matrix, np.log([float(q[2]) for q in quotes]), rcond=None)[0]
    return dict(zip(names, offsets))


def test_factors_equal_a_plain_fit(spark):
    rng = random.Random(3)
    groups = {"A": ["b", "A", "é"], "chain": [f"s{k}" for k in range(6)], "alone": ["x"]}
    quotes = []
    for group, sources in groups.items():
        for day in range(12):
            at = day % max(len(sources) - 1, 1)
            for source in sources if group == "A" else sources[at : at + 2]:  # neighbours only
                for _ in range(rng.randint(1, 3)):
                    quotes.append((group, "USD", Decimal(rng.randint(900, 1100)) / 7, source, dt.datetime(2024, 1, 1 + day, rng.randint(0, 23))))
    quotes = [(c, v, round(p, 10), s, t) for c, v, p, s, t in quotes]
    rows = spark.createDataFrame(quotes + [("A", "USD", Decimal(0), "zero", dt.datetime(2024, 1, 1))], QUOTES)
    got = {row.source_name: row for row in source_biases(rows).collect()}
    fit = plain_fit(quotes)
    assert got.keys() == fit.keys()
    for sources in groups.values():
        counts = np.array([sum(q[3] == s for q in quotes) for s in sources])
        mean = np.average([fit[s] for s in sources], weights=counts)
        assert [got[s].bias_factor for s in sources] == pytest.approx([np.exp(fit[s] - mean) for s in sources], rel=1e-9)
        assert {got[s].group_name for s in sources} == {min(sources)} and [got[s].quotes for s in sources] == list(counts)
    assert got["x"].bias_factor == 1

    dearer = rows.withColumn("price", F.when(F.col("coin_id") == "A", F.col("price") * 1000).otherwise(F.col("price")).cast("decimal(20,10)"))
    assert {r.source_name: r.bias_factor for r in source_biases(dearer).collect()} == pytest.approx({s: r.bias_factor for s, r in got.items()}, rel=1e-9)
    assert source_biases(rows.limit(0)).count() == 0
