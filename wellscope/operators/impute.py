"""Chained-regression imputation of numeric columns.

Missing cells start at their column mean. Each round regresses every column
on all the others, over the rows where that column was observed, and refills
its missing cells from the current values of the others (all columns updated
together from the previous round). The regressions need only per-column Gram
matrices of ``[1, x]``: each partition computes its masked Gram matrices with
NumPy and Spark sums them; the small ridge solves happen on the driver.

A row's filled cells follow from its observed ones and the coefficients of the
rounds so far, so they are worked out anew in each pass. The rows are stored
once, as they came, and no round writes any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.operators.partitioning import spread
from wellscope.session import run_path
from wellscope.sources.tables import nan_to_null, write_and_reload


def _table(batch: pa.RecordBatch, cols: list[str]) -> np.ndarray:
    """The columns side by side, with NaN for missing cells."""
    return np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in cols])


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(x), 1)), x])


def _filled(x: np.ndarray, means: np.ndarray, rounds: list[np.ndarray]) -> np.ndarray:
    """``x`` with its missing cells as the ``rounds`` of coefficients leave them."""
    missing = np.isnan(x)
    out = np.where(missing, means, x)
    for coef in rounds:
        out = np.where(missing, _with_one(out) @ coef.T, x)
    return out


def _masked_grams(cols: list[str], means: np.ndarray, rounds: list[np.ndarray]):
    p = len(cols)

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((p, p + 1, p + 1))
        for batch in batches:
            x = _table(batch, cols)
            observed, z = ~np.isnan(x), _with_one(_filled(x, means, rounds))
            for j in range(p):
                zj = z[observed[:, j]]
                total[j] += zj.T @ zj
        j, a = (i.ravel().astype("int32") for i in np.indices(total.shape[:2]))
        yield pa.RecordBatch.from_pydict({"j": j, "a": a, "g": pa.array(list(total.reshape(-1, p + 1)), pa.list_(pa.float64()))})
    return fn


def _refill(cols: list[str], means: np.ndarray, rounds: list[np.ndarray]):
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _filled(_table(batch, cols), means, rounds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(v) for v in values.T]], batch.schema.names)
    return fn


def _solve(grams: np.ndarray, ridge: float) -> np.ndarray:
    """Ridge coefficients of each column on ``[1, other columns]`` (intercept unpenalised).

    A row has a column's intercept, then one weight per column, 0 on itself. Columns that were
    never observed keep their values.
    """
    p = grams.shape[0]
    coef = np.zeros((p, p + 1))
    for j, g in enumerate(grams):
        if g[0, 0] == 0:
            coef[j, j + 1] = 1.0
            continue
        keep = [0] + [k + 1 for k in range(p) if k != j]
        reg = ridge * np.eye(len(keep))
        reg[0, 0] = 0.0
        coef[j, keep] = np.linalg.solve(g[np.ix_(keep, keep)] + reg, g[keep, j + 1])
    return coef


def iterative_impute(df: DataFrame, cols: list[str], key: str, rounds: int = 10,
                     ridge: float = 1e-3) -> DataFrame:
    """``key`` plus ``cols`` with missing (NULL or NaN) cells filled by chained regression."""
    base = spread(write_and_reload(df.select(key, *[nan_to_null(c).cast("double").alias(c) for c in cols]),
                                   run_path(df.sparkSession, "observed-cells")))
    means = np.array([m or 0.0 for m in base.agg(*[F.avg(c).alias(c) for c in cols]).first()])
    p, done = len(cols), []
    zero = F.array_repeat(F.lit(0.0), p + 1)
    summed = F.aggregate(F.collect_list("g"), zero, lambda acc, g: F.zip_with(acc, g, lambda u, v: u + v))
    for _ in range(rounds):
        rows = (base.select(*cols).mapInArrow(_masked_grams(cols, means, done), "j int, a int, g array<double>")
                .groupBy("j", "a").agg(summed.alias("g")).collect())
        grams = np.zeros((p, p + 1, p + 1))
        for r in rows:
            grams[r["j"], r["a"]] = r["g"]
        done.append(_solve(grams, ridge))
    return base.mapInArrow(_refill(cols, means, done), base.schema)
