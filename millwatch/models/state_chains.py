"""Model each machine as a Markov chain over the four known states.

Only the transition counting scales with data size. It produces a 4x4 count matrix per machine, which is then
solved with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count_if,
    inline,
    lit,
    struct,
)

from millwatch.functions.matrices import cofactor
from millwatch.functions.numbers import sum_columns, safe_divide
from millwatch.operators.downtime import consecutive_states
from millwatch.vocabulary import ERROR, STATES


def _transition_column_name(from_state: str, to_state: str) -> str:
    return f"{from_state}_to_{to_state}"


def _outgoing_transition_count(from_state: str) -> Column:
    return sum_columns(
        col(_transition_column_name(from_state, to_state)) for to_state in STATES
    )


def transition_counts(readings: DataFrame) -> DataFrame:
    """Count each of the 16 transitions between known states, returning one row per machine that has any."""
    from_state = col("from_state")
    to_state = col("to_state")
    counts = [
        count_if((from_state == a) & (to_state == b)).alias(
            _transition_column_name(a, b)
        )
        for a in STATES
        for b in STATES
    ]
    valid_transitions = consecutive_states(readings).filter(
        from_state.isin(*STATES) & to_state.isin(*STATES)
    )
    return valid_transitions.groupBy("machine_id").agg(*counts)


def long_run_state_shares(readings: DataFrame) -> DataFrame:
    """Compute the stationary distribution of each machine's chain, with one row per state.

    Add-one smoothing makes the distribution unique. By the Markov chain tree theorem it is
    proportional to the diagonal cofactors of I - P, so no iterative solver is needed.
    """
    transition_probabilities = {
        f"p_{_transition_column_name(a, b)}": (col(_transition_column_name(a, b)) + 1)
        / (_outgoing_transition_count(a) + len(STATES))
        for a in STATES
        for b in STATES
    }

    def laplacian_entry(from_state: str, to_state: str) -> Column:
        if from_state != to_state:
            return -col(f"p_{_transition_column_name(from_state, to_state)}")
        # Sum the exit probabilities instead of subtracting from 1 to preserve precision when they are tiny.
        return sum_columns(
            col(f"p_{_transition_column_name(from_state, other)}")
            for other in STATES
            if other != from_state
        )

    laplacian = [[laplacian_entry(a, b) for b in STATES] for a in STATES]
    weights = {
        f"weight_{state}": cofactor(laplacian, index, index)
        for index, state in enumerate(STATES)
    }
    shares = [
        struct(
            lit(state).alias("state"),
            _outgoing_transition_count(state).alias("observed_transitions"),
            (col(f"weight_{state}") / sum_columns(map(col, weights))).alias(
                "long_run_share"
            ),
        )
        for state in STATES
    ]
    machine_weights = (
        transition_counts(readings)
        .withColumns(transition_probabilities)
        .withColumns(weights)
    )
    return machine_weights.select("machine_id", inline(array(*shares)))


def error_reach_probability(readings: DataFrame, steps: int = 60) -> DataFrame:
    """Compute the probability that a machine reaches ERROR within ``steps`` readings from each non-error state.

    A state with no observed outgoing transitions is treated as absorbing.
    """
    non_error_states = [state for state in STATES if state != ERROR]

    def advance_step(acc: Column, _: Column) -> Column:
        def reach_probability(from_state: str) -> Column:
            indirect_weight = sum_columns(
                col(_transition_column_name(from_state, to_state)) * acc[to_state]
                for to_state in non_error_states
            )
            return safe_divide(
                col(_transition_column_name(from_state, ERROR)) + indirect_weight,
                _outgoing_transition_count(from_state),
                0.0,
            ).alias(from_state)

        return struct(*map(reach_probability, non_error_states))

    initial_probabilities = struct(
        *[lit(0.0).alias(state) for state in non_error_states]
    )
    probabilities = aggregate(
        array_repeat(lit(0), steps), initial_probabilities, advance_step
    )
    return (
        transition_counts(readings)
        .select("machine_id", inline(array(probabilities)))
        .unpivot("machine_id", non_error_states, "state", "error_probability")
    )
