"""Distributed solver for sparse, symmetric, positive definite systems too large to collect to the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import IterationCheckpoint, materialize


class ConvergenceError(ArithmeticError):
    """Raised when an iterative method does not reach its tolerance within the iteration limit."""


def solve_conjugate_gradient(
    matrix: DataFrame,
    unknowns: DataFrame,
    n_coupled: int = 512,
    tolerance: float = 1e-13,
    max_steps: int = 200,
) -> DataFrame:
    """Add a ``solution`` column to ``unknowns`` (``i``, ``target``), given a COO matrix (``i``, ``j``, ``entry``).

    Uses the preconditioned conjugate gradient method, computing matrix-vector products with joins. The
    preconditioner is exact for the ``n_coupled`` unknowns with the largest diagonal entries and diagonal (Jacobi)
    for the rest, so a system with at most ``n_coupled`` unknowns converges in one or two iterations.
    """
    preconditioner = materialize(
        _approximate_inverse(matrix, n_coupled), "preconditioner"
    )
    checkpoint = IterationCheckpoint("solver")
    residual, direction, preconditioned, matvec = map(
        F.col, ("residual", "direction", "scaled", "image")
    )
    state = unknowns.withColumns(
        {"solution": F.lit(0.0), "residual": F.col("target"), "direction": F.lit(0.0)}
    )
    errors: list[float] = []
    while True:
        state = checkpoint.replace(
            _with_matrix_vector_product(state, preconditioner, "residual", "scaled")
        )
        errors.append(
            state.agg(F.zeroifnull(F.sum(residual * preconditioned))).first()[0]
        )
        if errors[-1] <= tolerance**2 * errors[0]:
            return state.select(*unknowns.columns, "solution")
        if len(errors) > max_steps:
            raise ConvergenceError(
                f"{max_steps} steps leave {(errors[-1] / errors[0]) ** 0.5:.1e} of the residual"
            )
        updated = state.withColumn(
            "direction",
            preconditioned + (errors[-1] / errors[-2] if errors[1:] else 0) * direction,
        )
        state = checkpoint.replace(
            _with_matrix_vector_product(updated, matrix, "direction", "image")
        )
        step_size = errors[-1] / state.agg(F.sum(direction * matvec)).first()[0]
        solution = F.col("solution") + step_size * direction
        state = state.withColumns(
            {"solution": solution, "residual": residual - step_size * matvec}
        )


def _with_matrix_vector_product(
    state: DataFrame, matrix: DataFrame, vector: str, output: str
) -> DataFrame:
    terms = lookup_join(matrix, state.select(F.col("i").alias("j"), vector), ["j"])
    return state.drop(output).join(
        terms.groupBy("i").agg(F.sum(F.col("entry") * F.col(vector)).alias(output)), "i"
    )


def _approximate_inverse(matrix: DataFrame, n_coupled: int) -> DataFrame:
    diagonal = matrix.filter(F.col("i") == F.col("j"))
    coupled = diagonal.orderBy(F.desc("entry"), "i").limit(n_coupled)
    block = matrix.join(coupled.select("i"), "i", "left_semi").join(
        coupled.select("j"), "j", "left_semi"
    )
    inverse_diagonal = diagonal.join(coupled.select("i"), "i", "left_anti").withColumn(
        "entry", 1 / F.col("entry")
    )
    return (
        block.groupBy()
        .applyInArrow(_invert, "i bigint, j bigint, entry double")
        .unionByName(inverse_diagonal)
    )


def _invert(entries: pa.Table) -> pa.Table:
    ids = np.unique(entries["i"])
    dense = np.zeros((len(ids), len(ids)))
    dense[np.searchsorted(ids, entries["i"]), np.searchsorted(ids, entries["j"])] = (
        entries["entry"]
    )
    scales = np.sqrt(np.outer(dense.diagonal(), dense.diagonal()))
    inverse = np.linalg.inv(dense / scales) / scales
    return pa.table(
        {
            "i": np.repeat(ids, len(ids)),
            "j": np.tile(ids, len(ids)),
            "entry": inverse.ravel(),
        }
    )
