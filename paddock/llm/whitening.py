"""Whitening embeddings: centred, rotated to their main directions and scaled to variance 1 in each.

Equal vectors are grouped first, so that each distinct vector is counted,
multiplied and whitened once, however many rows hold it. Sums and covariances are
built per partition with numpy and added up by Spark; only tables as wide as a
vector reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import stored

# A vector held by more than one row in HOT is joined by broadcast; there are fewer than HOT of them.
HOT = 1000
# Variance below this share of the total is rounding noise.
NOISE = 1e-13


@dataclass(frozen=True)
class Spread:
    """Number, sums and covariance (divisor: the number) of weighted vectors."""

    n: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


@dataclass(frozen=True)
class Whitening:
    """Main directions (rows of ``axes``, by falling variance) with their variances and shares of the total variance."""

    spread: Spread
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def complete_vectors(df: DataFrame, column: str) -> DataFrame:
    """Leave out rows whose vector is NULL or empty or holds NULL, NaN or infinite entries."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return df.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def distinct_vectors(df: DataFrame, column: str) -> DataFrame:
    """The distinct vectors with the number of rows that hold each: vector, n."""
    return df.groupBy(F.col(column).alias("vector")).agg(F.count("*").alias("n"))


def weighted_spread(groups: DataFrame, column: str, weight: str) -> Spread | None:
    """Sums and covariance of a column of equally long vectors, each counted ``weight`` times; None for an empty table.

    Vectors are centred before they are multiplied, so a mean far from zero costs no precision. Sums of whole numbers
    are exact.
    """
    n, shortest, longest = groups.agg(F.sum(weight), F.min(F.size(column)), F.max(F.size(column))).first()
    if not n:
        return None
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries; all need the same number")
    if not longest:
        return Spread(int(n), [], np.zeros((0, 0)))
    entries = groups.select(F.col(weight).alias("w"), F.posexplode(column).alias("at", "c"))
    sums = [r[1] for r in sorted(entries.groupBy("at").agg(F.sum(F.col("c") * F.col("w"))).collect())]
    mean = np.array([s / n for s in sums])

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((longest, longest))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch["vector"].to_numpy()).astype(np.float64) - mean
                total += (centred * batch["w"].to_numpy(dtype=np.float64)[:, None]).T @ centred
        yield pd.DataFrame({"at": range(longest), "part": list(total)})

    parts = groups.select(F.col(column).alias("vector"), F.col(weight).alias("w")).mapInPandas(products, "at int, part array<double>")
    rows = parts.groupBy("at").agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total")).collect()
    covariance = np.array([r["total"] for r in sorted(rows)]) / n
    return Spread(int(n), sums, (covariance + covariance.T) / 2)


def fit_whitening(groups: DataFrame, components: int, weight: str = "n") -> Whitening | None:
    """Learn up to ``components`` main directions from distinct vectors; None if there are none.

    ``weight`` names the column that says how often a vector counts: its number of rows, or a column of ones to let
    every distinct vector count once. Directions in which the vectors don't vary are left out.
    """
    spread = weighted_spread(groups, "vector", weight)
    if spread is None:
        return None
    variances, axes = np.linalg.eigh(spread.covariance)
    total = float(np.trace(spread.covariance))
    order = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > NOISE * total]
    return Whitening(spread, axes.T[order], variances[order], variances[order] / total if total else variances[order])


def whiten_groups(groups: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``: the centred vector along each main direction, divided by the standard deviation there."""
    mean, scaled = model.spread.mean, (model.axes / np.sqrt(model.variances)[:, None]).T

    def whitened(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors.to_numpy()).astype(np.float64) - mean) @ scaled)) if len(vectors) else vectors

    return groups.withColumn("whitened", F.pandas_udf(whitened, "array<double>")("vector"))


def join_back(rows: DataFrame, column: str, groups: DataFrame, total: int) -> DataFrame:
    """Give each of ``total`` rows the ``whitened`` vector of its group.

    Vectors that many rows share are joined by broadcast, the others by a shuffle in which no key is large.
    """
    shared = F.col("n") * HOT > total
    found = [groups.where(part).select(F.col("vector").alias(column), "whitened") for part in (shared, ~shared)]
    hot = F.broadcast(found[0])
    others = rows.join(hot.select(column), column, "left_anti").join(found[1], column)
    return rows.join(hot, column).unionByName(others)


def whiten(df: DataFrame, column: str, components: int = 8, each_once: bool = False) -> tuple[DataFrame, DataFrame, Whitening | None]:
    """Whiten a column of vectors.

    Returns the rows with ``whitened`` added, the distinct vectors (vector, n and whitened) and the fitted model. Rows
    without a complete vector are left out (see :func:`complete_vectors`); the model is None if none remain, and the
    tables are then empty. With ``each_once`` repeated vectors count once in the fit. Vectors of different lengths are
    an error. ``df`` is read twice, and a column of it named whitened is replaced.
    """
    rows = complete_vectors(df.drop("whitened") if column != "whitened" else df, column)
    groups = stored(distinct_vectors(rows, column).withColumn("once", F.lit(1)), "vectors")
    model = fit_whitening(groups, components, "once" if each_once else "n")
    if model is None:
        nothing = F.array().cast("array<double>")
        return rows.withColumn("whitened", nothing), groups.drop("once").withColumn("whitened", nothing), None
    groups = stored(whiten_groups(groups.drop("once"), model), "whitened")
    total = groups.agg(F.sum("n")).first()[0]
    return join_back(rows, column, groups, total), groups, model


def identity_error(groups: DataFrame) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    spread = weighted_spread(groups, "whitened", "n")
    return 0.0 if spread is None else float(np.abs(spread.covariance - np.eye(len(spread.sums))).max(initial=0.0))
