"""Distributed solver for sparse linear systems that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.scratch import IterationCheckpointer, materialize, measure

# The "image" columns hold the product of the system matrix and a vector.
_ITERATE_COLUMNS = ("solution", "direction", "direction_image")


class ConvergenceError(RuntimeError):
    """The solver did not converge within the maximum number of iterations."""


def solve_linear_system(
    equations: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float,
    max_steps: int = 500,
) -> DataFrame:
    """Solve a symmetric positive definite system, iterating until no absolute residual exceeds ``tolerance``.

    ``equations`` has the columns ``(unknown, diagonal, target)``, and ``off_diagonal`` has every
    off-diagonal matrix entry as ``(unknown, other, weight)``. Returns ``(unknown, solution)``.

    Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner, in the variant of
    Chronopoulos and Gear (1989), which needs one pass per iteration.
    """
    off_diagonal = materialize(off_diagonal)
    checkpointer = IterationCheckpointer()
    state = checkpointer.advance(equations).selectExpr(
        "unknown",
        "diagonal",
        "target AS residual",
        *(f"0d AS {name}" for name in _ITERATE_COLUMNS),
    )
    residual = F.col("residual")
    matvec = F.col("image")
    correction = residual / F.col("diagonal")
    prev_rho = prev_step_size = None
    for _ in range(max_steps):
        state = checkpointer.advance(_with_correction_matvec(state, off_diagonal))
        metrics = measure(
            state,
            worst=F.max(F.abs(residual)),
            progress=F.sum(residual * correction),
            curvature=F.sum(matvec * correction),
        )
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.select("unknown", "solution")
        rho = metrics["progress"]
        curvature = metrics["curvature"]
        beta = 0.0
        if prev_rho:
            beta = rho / prev_rho
            curvature -= beta * rho / prev_step_size
        step_size = rho / curvature
        direction = correction + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "solution": F.col("solution") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
        prev_rho, prev_step_size = rho, step_size
    raise ConvergenceError(
        f"a residual still exceeds {tolerance} after {max_steps} steps"
    )


def _with_correction_matvec(state: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Set ``image`` to the product of the system matrix and ``residual / diagonal``.

    The diagonal term of that product is the residual itself.
    """
    corrections = state.selectExpr(
        "unknown AS other", "residual / diagonal AS correction"
    )
    terms = off_diagonal.join(corrections, "other").selectExpr(
        "unknown", "weight * correction AS image"
    )
    return (
        state.withColumn("image", F.col("residual"))
        .unionByName(terms, allowMissingColumns=True)
        .groupBy("unknown")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("image", "diagonal", "residual", *_ITERATE_COLUMNS)
            )
        )
    )
