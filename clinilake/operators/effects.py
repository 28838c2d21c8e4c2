"""Ridge regression with two crossed factors of arbitrary cardinality."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.functions.measures import sum_columns
from clinilake.operators.frames import collect_aggregates, union_all
from clinilake.operators.joins import repeated_join, skew_join
from clinilake.sources.scratch import IterationStore, materialize

MAX_ITERATIONS = 1000

Step = Callable[[DataFrame], DataFrame]


def fit_two_way_effects(
    cells_df: DataFrame, penalty: float, tolerance: float = 1e-9
) -> DataFrame:
    """Estimate each subject's mean outcome, adjusted for a second factor, the control.

    ``cells_df`` has one row per ``subject`` and ``control`` with the number of ``trials`` and the
    ``total`` of their outcomes. Each outcome is modeled as the overall mean plus one effect per
    factor, minimizing squared error with an L2 ``penalty`` on the effects. Returns ``subject``,
    ``trials``, ``total`` and ``adjusted_mean``, within ``tolerance`` of the exact solution.

    The control effects are eliminated algebraically, and the reduced system is solved with the
    conjugate gradient method. Vectors stay distributed; only scalars are collected to the driver.
    """
    trials = F.col("trials")
    shrinkage = F.col("shrinkage")
    controls_df = cells_df.groupBy("control").agg(
        (1 / (F.sum(trials) + penalty)).alias("shrinkage"),
        F.sum("total").alias("control_total"),
    )
    cells_df = materialize(skew_join(cells_df, controls_df, "control"))
    global_mean = F.lit(
        collect_aggregates(cells_df, mean=F.sum("total") / F.sum(trials))["mean"]
    ).cast("double")
    cell_residual = F.col("total") - trials * shrinkage * (
        F.col("control_total") + penalty * global_mean
    )
    system_df = cells_df.groupBy("subject").agg(
        *sum_columns("trials", "total"),
        (penalty + F.sum(trials - trials * shrinkage * trials)).alias("diagonal"),
        (penalty + F.sum(penalty * shrinkage * trials)).alias("row_sum"),
        F.sum(cell_residual).alias("residual"),
    )
    with (
        repeated_join(cells_df, "subject", "control") as by_subject,
        repeated_join(cells_df, "control", "subject") as by_control,
    ):
        matvec = partial(_with_matvec_product, by_subject, by_control, penalty)
        solution_df = _solve_conjugate_gradient(
            materialize(system_df), matvec, tolerance
        )
    adjusted_mean = (global_mean + F.col("effect")).alias("adjusted_mean")
    return solution_df.select("subject", "trials", "total", adjusted_mean)


def _with_matvec_product(
    by_subject: Step, by_control: Step, penalty: float, state: DataFrame
) -> DataFrame:
    """Set ``product`` to the system matrix multiplied by the ``direction`` vector."""
    trials = F.col("trials")
    direction = F.col("direction")
    absorbed_df = (
        by_subject(state.select("subject", "direction"))
        .groupBy("control")
        .agg(F.sum(trials * F.col("shrinkage") * direction).alias("absorbed"))
    )
    indirect_df = by_control(absorbed_df).select(
        "subject", (-trials * F.col("absorbed")).alias("product")
    )
    direct_df = state.withColumn("product", (trials + penalty) * direction)
    return (
        union_all([direct_df, indirect_df])
        .groupBy("subject")
        .agg(*sum_columns(*direct_df.columns[1:]))
    )


def _solve_conjugate_gradient(
    system_df: DataFrame, matvec: Step, tolerance: float
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    diagonal = F.col("diagonal")
    aggregates = {
        # The matrix is diagonally dominant, so this bounds the error of every effect.
        "error": F.max(F.abs(residual) / F.col("row_sum")),
        "curvature": F.sum(direction * product),
        "residual_norm": F.sum(residual * residual / diagonal),
        "cross": F.sum(residual * product / diagonal),
        "product_norm": F.sum(product * product / diagonal),
    }
    store = IterationStore()
    state = system_df.withColumns(
        {"effect": F.lit(0.0), "direction": residual / diagonal}
    )
    for _ in range(MAX_ITERATIONS):
        state = store.save(matvec(state))
        stats = collect_aggregates(state, **aggregates)
        if (stats["error"] or 0.0) <= tolerance:
            return state
        alpha = stats["residual_norm"] / stats["curvature"]
        next_norm = stats["residual_norm"] - alpha * (
            2 * stats["cross"] - alpha * stats["product_norm"]
        )
        beta = max(next_norm, 0.0) / stats["residual_norm"]
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * product,
            }
        ).withColumn("direction", residual / diagonal + beta * direction)
    raise ArithmeticError(f"effects did not converge in {MAX_ITERATIONS} iterations")
