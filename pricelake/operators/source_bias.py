"""By what factor each source quotes above or below the others.

The logarithm of a price is modelled as a level of its day, coin and currency (a cell) plus an
offset of its source, fitted by least squares.  Without the levels, one equation per source is
left.  Conjugate gradients solve them: each step is a pass over the cells on Spark, and only
one number per source comes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.dates import metric_day
from pricelake.session import materialize

CELL = ["day", "coin_id", "vs_currency"]
#: Largest correction of a logarithmic offset at which the fit ends.
PRECISION = 1e-13
RESULT = "source_name string, bias_factor double, group_name string, quotes long"


def source_biases(quotes: DataFrame) -> DataFrame:
    """One row per source with a positive price.

    Sources are compared within groups, linked by cells that they share; a group's offsets,
    weighted by quotes, have mean 0.  ``group_name`` is the first name of the group.
    """
    observed = materialize(
        quotes.where("price > 0").groupBy(metric_day(F.col("source_timestamp")).alias("day"), "coin_id", "vs_currency", "source_name").agg(
            F.count("*").alias("quotes"), F.sum(F.log(F.col("price").cast("double"))).alias("logs")),
        "source-cells",
    )
    cell = Window.partitionBy(*CELL)
    n, in_cell = F.col("quotes"), F.sum("quotes").over(cell)
    sources = observed.select(
        "source_name", "quotes", (F.col("logs") - n * F.sum("logs").over(cell) / in_cell).alias("excess"), (n - n * n / in_cell).alias("linked"),
    ).groupBy("source_name").agg(F.sum("quotes").alias("quotes"), F.sum("excess").alias("excess"), F.sum("linked").alias("linked"))
    known = sorted(sources.collect())  # one row per source
    names = [row.source_name for row in known]
    quotes_of, excess, linked = (np.array([row[k] for row in known], float) for k in (1, 2, 3))

    numbers = quotes.sparkSession.createDataFrame(list(zip(names, range(len(names)))), "source_name string, source int")
    shared = observed.join(numbers, "source_name").groupBy(*CELL).agg(F.array_sort(F.collect_list(F.struct("source", "quotes"))).alias("members"))
    # Cells with the same sources and numbers of quotes weigh alike, so they are counted.
    cells = materialize(shared.where(F.size("members") > 1).groupBy("members").agg(F.count("*").alias("cells")), "shared-cells")

    group = _groups(cells, len(names))
    offsets = _solve(cells, excess, linked)
    weight = np.bincount(group, quotes_of, len(names))
    mean = np.bincount(group, quotes_of * offsets, len(names)) / np.maximum(weight, 1)
    alone = np.bincount(group, minlength=len(names))[group] == 1
    factors = np.exp(np.where(alone, 0, offsets - mean[group]))
    rows = [(name, float(factor), names[first], row.quotes) for name, factor, first, row in zip(names, factors, group, known)]
    return quotes.sparkSession.createDataFrame(rows, RESULT)


def _groups(cells: DataFrame, sources: int) -> np.ndarray:
    """For each source, the first one that shared cells link it to."""
    group = np.arange(sources)
    while True:
        found = np.minimum(group, _over_cells(cells, group, _first_in_cell, F.min)).astype(int)
        found = found[found]
        if (found == group).all():
            return group
        group = found


def _solve(cells: DataFrame, excess: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Offsets that explain each source's ``excess`` over the means of its cells."""
    scale = np.where(linked > 0, linked, 1)
    offsets, left = np.zeros(len(excess)), np.where(linked > 0, excess, 0)
    step = correction = left / scale
    for _ in range(2 * len(excess)):
        if np.abs(correction).max() <= PRECISION:
            break
        explained = _over_cells(cells, step, _above_cell_mean, F.sum)
        size = (left @ correction) / (step @ explained)
        before = left @ correction
        offsets, left = offsets + size * step, left - size * explained
        correction = left / scale
        step = correction + (left @ correction) / before * step
    return offsets


def _over_cells(cells: DataFrame, values: np.ndarray, compare, combine) -> np.ndarray:
    """``compare`` each cell's sources by their ``values``, and ``combine`` the results per source."""
    start = values.astype(float) if combine is F.min else np.zeros(len(values))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = start.copy()
        for batch in batches:
            members = batch["members"]
            if len(members):
                lengths = members.value_lengths().to_numpy()
                source, quotes = (members.flatten().field(k).to_numpy() for k in (0, 1))
                compare(result, values, source, quotes, np.cumsum(lengths) - lengths, lengths, batch["cells"].to_numpy())
        yield pa.RecordBatch.from_pydict({"source": np.arange(len(result), dtype=np.int32), "value": result})

    combined = cells.mapInArrow(part, "source int, value double").groupBy("source").agg(combine("value").alias("value"))
    out = start.copy()
    for row in combined.collect():
        out[row.source] = row.value
    return out


def _first_in_cell(result, values, source, quotes, starts, lengths, cells) -> None:
    np.minimum.at(result, source, np.repeat(np.minimum.reduceat(values[source], starts), lengths))


def _above_cell_mean(result, values, source, quotes, starts, lengths, cells) -> None:
    mean = np.add.reduceat(quotes * values[source], starts) / np.add.reduceat(quotes, starts)
    np.add.at(result, source, np.repeat(cells, lengths) * quotes * (values[source] - np.repeat(mean, lengths)))
