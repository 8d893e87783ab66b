"""Linear equations whose unknowns are the rows of a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.session import new_run_folder
from reelstar.sources import write_and_read


def conjugate_gradients(start: DataFrame, times: Callable[[DataFrame], DataFrame], error: float = 1e-20) -> DataFrame:
    """Solve A x = b for a symmetric, positive definite matrix A that is never built.

    ``start`` has one row per unknown with its ``b``; the result adds ``x``.
    ``times`` gets these rows with a column ``p`` and returns them with
    ``ap``, the product of A and ``p``. Steps end when the squared remainder is below
    ``error`` times its start. Each step's rows are written to the shared
    folder, so a lost executor costs one step at most.
    """
    folder = new_run_folder(start.sparkSession, "solve")
    state = write_and_read(start.select("*", F.lit(0.0).alias("x"), F.col("b").alias("r"), F.col("b").alias("p")), f"{folder}/0")
    columns = start.columns
    first = rest = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
    step = 0
    while rest > error * first:
        step += 1
        moved = write_and_read(times(state), f"{folder}/{step}")
        a = rest / moved.agg(F.sum(F.col("p") * F.col("ap"))).first()[0]
        r = F.col("r") - a * F.col("ap")
        new = moved.agg(F.sum(r * r)).first()[0]
        state = moved.select(*columns, (F.col("x") + a * F.col("p")).alias("x"), r.alias("r"), (r + new / rest * F.col("p")).alias("p"))
        rest = new
    return state.select(*columns, "x")
