"""Linear systems whose matrix is a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conjugate_gradients(matrix: DataFrame, diagonal: np.ndarray, right: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """Solve A x = ``right`` for a symmetric positive definite matrix.

    ``matrix`` has the entries (``i``, ``j``, ``value``) above the diagonal;
    absent ones are 0. Every step multiplies it by one vector: tasks add up
    their entries' products, and their sums are added by index. The driver
    holds a few vectors, never the matrix. Steps end when the remainder,
    scaled by the diagonal, has shrunk to ``tolerance`` of its start.
    """
    n = len(right)

    def product(vector: np.ndarray) -> np.ndarray:
        def partial(batches):
            total = np.zeros(n)
            for batch in batches:
                i, j, value = (batch[c].to_numpy() for c in ("i", "j", "value"))
                total += np.bincount(i, value * vector[j], n) + np.bincount(j, value * vector[i], n)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["i", "value"])

        sums = matrix.mapInArrow(partial, "i long, value double").groupBy("i").agg(F.sum("value").alias("value")).toArrow()
        result = diagonal * vector
        result[sums["i"].to_numpy()] += sums["value"].to_numpy()
        return result

    solution, rest = np.zeros(n), right.astype(float)
    scaled = rest / diagonal
    direction, size = scaled, float(rest @ scaled)
    enough = size * tolerance**2
    for _ in range(10 * n):
        if size <= enough:
            return solution
        image = product(direction)
        step = size / float(direction @ image)
        solution, rest = solution + step * direction, rest - step * image
        scaled = rest / diagonal
        before, size = size, float(rest @ scaled)
        direction = scaled + size / before * direction
    raise ArithmeticError("the system did not converge; its matrix may not be positive definite")
