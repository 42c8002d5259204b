"""Depth-first ordering of reply trees of any size, by list ranking their Euler tours (Tarjan and Vishkin, 1985).

An Euler tour enters a message, visits its replies in order, and exits it. Each step's predecessor can be derived from
adjacent messages alone, and prefix sums along the resulting linked list give position and depth. The sums are computed
by pointer jumping: first within blocks of a conversation, which resolves all but the longest conversations, and then
across blocks with self-joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, xxhash64

from millwatch.llm.arrays import resolve_chains
from millwatch.llm.portions import Columns, map_groups
from millwatch.llm.staging import materialize
from millwatch.operators.timeline import Timeline

_STEP_COUNTS_SCHEMA = "conv_id long, step long, before long, entered long, depth long"


def compute_reply_order(replies: DataFrame, block_messages: int) -> DataFrame:
    """Compute the zero-based ``position`` and ``depth`` of each (``conv_id``, ``message``) from ``reply_to`` links.

    Messages must be numbered from 1, and only the first message may have a null ``reply_to``.
    """
    steps = _build_euler_tour(replies).withColumn(
        "block", xxhash64("conv_id", floor(F.abs("step") / block_messages))
    )
    step_counts = materialize(
        map_groups(
            steps, "block", _compute_prefix_counts, _STEP_COUNTS_SCHEMA, block_messages
        )
    )
    while not step_counts.where("before IS NOT NULL").isEmpty():
        step_counts = materialize(
            step_counts.where("before IS NULL").unionByName(_jump_pointers(step_counts))
        )
    entry_steps = step_counts.where("step > 0")
    return entry_steps.selectExpr(
        "conv_id", "step AS message", "entered - 1 AS position", "depth - 1 AS depth"
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Return each tour ``step`` with its predecessor, ``before``. Step ``n`` enters message ``n``; ``-n`` exits it."""
    replies = replies.select("conv_id", "message", "reply_to")
    siblings = (
        Timeline.of(replies, ["conv_id", "reply_to"], ["message"])
        .with_previous("message")
        .rows
    )
    last_replies = (
        replies.groupBy("conv_id", "reply_to")
        .agg(F.max("message"))
        .toDF("conv_id", "message", "last_reply")
    )
    return siblings.join(last_replies, ["conv_id", "message"], "left").selectExpr(
        "conv_id",
        """stack(2, message, coalesce(-previous_message, reply_to), -message, coalesce(-last_reply, message))
           AS (step, before)""",
    )


def _compute_prefix_counts(steps: pa.RecordBatch) -> Columns:
    """Sum each step's counts back to the start of its tour, or to a predecessor (``before``) in another block."""
    conv_ids = steps["conv_id"].to_numpy()
    step_ids = steps["step"].to_numpy()
    predecessor_keys = pd.MultiIndex.from_arrays(
        [conv_ids, steps["before"].fill_null(0).to_numpy()]
    )
    predecessor_indices = pd.MultiIndex.from_arrays([conv_ids, step_ids]).get_indexer(
        predecessor_keys
    )
    chain_ends, totals = resolve_chains(
        predecessor_indices, np.column_stack([step_ids > 0, np.sign(step_ids)])
    )
    counts = {"entered": totals[:, 0], "depth": totals[:, 1]}
    return {
        "conv_id": conv_ids,
        "step": step_ids,
        "before": steps["before"].take(chain_ends),
        **counts,
    }


def _jump_pointers(step_counts: DataFrame) -> DataFrame:
    """Return the unresolved steps after one round of pointer jumping. No two steps share a predecessor."""
    predecessors = step_counts.toDF(
        "conv_id", "before", "further", "entered_earlier", "depth_earlier"
    )
    return step_counts.join(predecessors, ["conv_id", "before"]).selectExpr(
        "conv_id",
        "step",
        "further AS before",
        "entered + entered_earlier AS entered",
        "depth + depth_earlier AS depth",
    )
