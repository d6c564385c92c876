"""Removal effects in a first-order Markov chain of journeys that end in conversion or loss.

A state's conversion probability is the weighted mean over its outgoing transitions, which gives
one sparse linear system per removed state. Vectors are stored as (removed, state) rows and joined
to the transitions on each iteration, so no task has to hold the whole chain. The solver uses the
conjugate residual method, which converges quickly even if a few long journeys cause slow mixing.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    count_distinct,
    greatest,
    isnull,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from loanflow.operators.keyed import join_null_safe
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.workspace import materialize, create_temp_dir

# Removals are solved in batches so that each iteration joins and writes about this many values.
_VALUES_PER_PASS = 2**28
_TOLERANCE = 1e-14
_MAX_SEARCH_DIRECTIONS = 30


def removal_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Return each ``state`` with its ``steps`` count, the chain's ``base_probability`` of
    conversion, and ``probability_without``, which treats entering the state as a loss.

    ``transitions_df`` has one row per ``state`` and ``next_state`` (null at the end of a journey).
    ``steps`` counts the transitions, of which ``starts`` begin a journey and ``conversions`` convert.
    """
    spark = transitions_df.sparkSession
    transitions_df = materialize(transitions_df, "journey-steps")
    counts_df = transitions_df.agg(
        count_distinct("state"), F.count("*"), F.sum("starts")
    )
    state_count, edge_count, journey_count = counts_df.first()
    totals = (F.sum(name).alias(name) for name in ("steps", "starts", "conversions"))
    states_df = transitions_df.groupBy("state").agg(*totals)
    # Null represents the baseline chain, with no state removed.
    removals_df = states_df.select(col("state").alias("removed")).union(
        spark.sql("SELECT NULL")
    )
    value_count = state_count * (edge_count + 2 * _MAX_SEARCH_DIRECTIONS * state_count)
    batch_count = min(value_count // _VALUES_PER_PASS, state_count) + 1

    temp_dir = create_temp_dir(spark, "removals")
    conversion_probability = greatest(
        F.sum(col("starts") * col("probability")) / journey_count, lit(0.0)
    )
    for batch in range(batch_count):
        batch_df = removals_df.filter(
            pmod(xxhash64("removed"), lit(batch_count)) == batch
        )
        remaining_states_df = batch_df.join(
            states_df, ~col("removed").eqNullSafe(col("state"))
        )
        solution_df = (
            _solve_conversion_probabilities(
                remaining_states_df, transitions_df, temp_dir
            )
            .groupBy("removed")
            .agg(conversion_probability.alias("chance"))
        )
        solution_df.write.mode("append").parquet(f"{temp_dir}/chances")

    probabilities_df = spark.read.schema(solution_df.schema).parquet(
        f"{temp_dir}/chances"
    )
    base_probability = (
        probabilities_df.filter(isnull("removed")).select("chance").scalar()
    )
    return states_df.join(
        probabilities_df, col("state") == col("removed"), "left"
    ).select(
        "state",
        "steps",
        base_probability.alias("base_probability"),
        zeroifnull("chance").alias("probability_without"),
    )


def _solve_conversion_probabilities(
    remaining_states_df: DataFrame, transitions_df: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Solve for the conversion ``probability`` of the states that remain after each removal."""
    vectors_df = remaining_states_df.withColumns(
        {
            "probability": lit(0.0),
            "residual": col("conversions") / col("steps"),
            "directions": array().cast("array<struct<move: double, effect: double>>"),
        }
    ).withColumn(
        "allowed_error", _TOLERANCE**2 * _weighted_dot("residual", "residual")
    )
    is_unconverged = _weighted_dot("residual", "residual") > col("allowed_error")
    for iteration in count():
        flagged_df = vectors_df.withColumn("is_open", is_unconverged)
        vectors_df = overwrite_parquet(flagged_df, f"{checkpoint_dir}/{iteration % 2}")
        if vectors_df.filter("is_open").isEmpty():
            return vectors_df
        vectors_df = _run_solver_step(
            _with_residual_matvec(vectors_df, transitions_df),
            min(iteration, _MAX_SEARCH_DIRECTIONS),
        )


def _with_residual_matvec(
    vectors_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Add ``effect``, the product ``(I - P) r`` for transition matrix ``P`` and residual ``r``."""
    successor_sums_df = (
        vectors_df.filter("is_open")
        .select("removed", col("state").alias("next_state"), "residual")
        .join(transitions_df, "next_state")
        .groupBy("removed", "state")
        .agg(F.sum(col("steps") * col("residual")).alias("ahead"))
    )
    matvec = col("residual") - zeroifnull("ahead") / col("steps")
    joined_df = join_null_safe(
        vectors_df, successor_sums_df, ["removed", "state"], "left"
    )
    return joined_df.withColumn("effect", matvec).drop("ahead")


def _run_solver_step(vectors_df: DataFrame, direction_count: int) -> DataFrame:
    """Minimize the residual along a direction whose ``effect`` is orthogonal to the stored ones."""
    directions = col("directions")
    coefficients = array(
        *(
            _weighted_dot("effect", directions[i]["effect"])
            for i in range(direction_count)
        )
    )

    def orthogonalize(name: str, field: str) -> Column:
        projections = zip_with(
            "overlaps",
            directions,
            lambda coefficient, direction: coefficient * direction[field],
        )
        return aggregate(
            projections, col(name), lambda acc, projection: acc - projection
        )

    def step_delta(name: str) -> Column:
        return when(col("is_open"), col("reach") * col(name) / col("square")).otherwise(
            0
        )

    normalized_direction = struct(
        *(try_divide(name, sqrt("square")).alias(name) for name in ("move", "effect"))
    )
    return (
        vectors_df.withColumn("overlaps", coefficients.cast("array<double>"))
        .withColumns(
            {
                "move": orthogonalize("residual", "move"),
                "effect": orthogonalize("effect", "effect"),
            }
        )
        .withColumns(
            {
                "square": _weighted_dot("effect", "effect"),
                "reach": _weighted_dot("effect", "residual"),
            }
        )
        .withColumns(
            {
                "probability": col("probability") + step_delta("move"),
                "residual": col("residual") - step_delta("effect"),
                "directions": F.slice(
                    array_prepend(directions, normalized_direction),
                    1,
                    _MAX_SEARCH_DIRECTIONS,
                ),
            }
        )
        .drop("overlaps", "move", "effect", "square", "reach")
    )


def _weighted_dot(left: str, right: Column | str) -> Column:
    """Return the dot product per removal, weighted by visit count.

    The weighting makes each system positive definite, so the solver converges.
    """
    right = col(right) if isinstance(right, str) else right
    return F.sum(col("steps") * col(left) * right).over(Window.partitionBy("removed"))
