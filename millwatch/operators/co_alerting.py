"""Group machines that repeatedly raise critical alerts in the same minutes.

Two machines are linked if their sets of critical minutes overlap enough. A self-join on minute would be
quadratic in a plant-wide outage, so the exact result is computed as follows:

* A minute with at most ``max_quiet_machines`` alerting machines is *quiet*. Pairs that share one are checked
  individually, which gives at most ``max_quiet_machines`` candidate pairs per machine and minute.
* All other pairs share only *crowded* minutes (the hot keys), so whether they are linked depends only on each
  machine's crowded minutes and its total number of critical minutes. Machines that match on both form a
  *cohort*, and cohorts are compared instead of machines. An outage that affects a million machines in the
  same way produces only a few cohorts.
* ``similar_sets`` compares only cohorts that share two minutes from which the link threshold is still reachable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from millwatch.functions.measures import count_measure
from millwatch.functions.times import MINUTE, floor_time
from millwatch.operators.components import connected_components
from millwatch.operators.similar_sets import LinkRule, find_similar_sets
from millwatch.operators.skew import salted_join
from millwatch.operators.timeline import Timeline
from millwatch.session import materialize
from millwatch.vocabulary import CRITICAL


def co_alerting_groups(
    alerts: DataFrame,
    rule: LinkRule = LinkRule(),
    max_quiet_machines: int = 32,
    max_listed: int = 8192,
    block_size: int = 2048,
) -> DataFrame:
    """Return each machine's critical minute count, direct link count and group (connected component).

    ``max_quiet_machines``, ``max_listed`` and ``block_size`` tune how the work is split and never affect the result.
    """
    minutes = materialize(
        alerts.filter(col("alert_level") == CRITICAL)
        .select("machine_id", floor_time("timestamp", MINUTE).alias("minute"))
        .distinct()
    )
    minutes = (
        Timeline.of(minutes, ["minute"], ["machine_id"])
        .with_overall(crowd=count_measure())
        .rows
    )
    is_quiet = col("crowd") <= max_quiet_machines

    # The array is bounded: at most one entry per calendar minute, however many alerts a machine raises.
    minutes_by_frequency = sort_array(
        collect_list(when(~is_quiet, struct("crowd", "minute")))
    )["minute"]
    machines = materialize(
        minutes.groupBy("machine_id")
        .agg(
            count("*").alias("size"),
            transform(minutes_by_frequency, unix_seconds).alias("crowded"),
        )
        .withColumn("cohort", sha2(to_json(struct("size", "crowded")), 256))
    )
    by_cohort = machines.groupBy("cohort", "size", col("crowded").alias("items"))
    cohorts = materialize(
        by_cohort.agg(F.min("machine_id").alias("key"), count("*").alias("weight"))
    )
    pairs = materialize(
        _links_needing_quiet_minutes(minutes.filter(is_quiet), machines, rule)
    )
    has_internal_links = rule.holds(size("items"), col("size"), col("size")) & (
        col("weight") > 1
    )
    internal_links = cohorts.filter(has_internal_links).select(
        "key", col("weight") - 1, lit(None)
    )
    cohort_links = materialize(
        find_similar_sets(cohorts, rule, max_listed, block_size).union(internal_links)
    )

    degrees = cohort_links.groupBy("key").agg(F.sum("partners").alias("cohort_links"))
    members = salted_join(
        machines.drop("crowded"),
        degrees.join(cohorts.select("key", "cohort"), "key"),
        ["cohort"],
    )
    edges = (
        pairs.union(members.select("machine_id", "key"))
        .union(cohort_links.select("key", "tied_to"))
        .dropna()
    )
    pair_counts = (
        pairs.select(explode(array("a", "b")).alias("machine_id"))
        .groupBy("machine_id")
        .count()
    )
    grouped = (
        members.join(pair_counts, "machine_id", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "machine_id"),
            "machine_id",
            "left",
        )
        .select(
            "machine_id",
            col("size").alias("critical_minutes"),
            (zeroifnull("count") + zeroifnull("cohort_links")).alias("links"),
            coalesce("component", "machine_id").alias("group_id"),
        )
    )
    return (
        Timeline.of(materialize(grouped), ["group_id"], ["machine_id"])
        .with_overall(group_size=count_measure())
        .rows
    )


def _links_needing_quiet_minutes(
    quiet_minutes: DataFrame, machines: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return the linked machine pairs (``a`` < ``b``) that would not satisfy ``rule`` on crowded minutes alone."""

    def select_join_side(side: str, **columns: Column) -> DataFrame:
        renamed = [column.alias(f"{name}_{side}") for name, column in columns.items()]
        return machines.select(col("machine_id").alias(side), *renamed)

    counts = {"size": col("size"), "room": array_size("crowded")}
    sizes = col("size_a"), col("size_b")
    crowded_overlap = array_size(array_intersect("crowded_a", "crowded_b"))
    return (
        quiet_minutes.select("minute", col("machine_id").alias("a"))
        .join(quiet_minutes.select("minute", col("machine_id").alias("b")), "minute")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(count("*").alias("quiet"))
        .join(select_join_side("a", **counts), "a")
        .join(select_join_side("b", **counts), "b")
        # An upper bound on the overlap prunes most pairs before the crowded-minute arrays are joined.
        .filter(rule.holds(col("quiet") + least("room_a", "room_b"), *sizes))
        .join(select_join_side("a", crowded=col("crowded")), "a")
        .join(select_join_side("b", crowded=col("crowded")), "b")
        .filter(
            rule.holds(col("quiet") + crowded_overlap, *sizes)
            & ~rule.holds(crowded_overlap, *sizes)
        )
        .select("a", "b")
    )
