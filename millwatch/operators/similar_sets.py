"""An exact similarity self-join of sets, in which the work for each set is bounded by its own candidates.

Deal all items into ``c`` classes. Two sets that share more than ``c`` items share two of one class, so each such pair
of a set's items is a *signature*, and only sets with a common signature are candidates. ``c`` is the greatest power
of two that the larger set's least overlap allows, which keeps signatures in proportion to items. Candidates are pruned
by prefix, size and position (Xiao et al., 2008) and by their number of common signatures. The rest are verified once.

A set with very many candidates is *dense*. Listing pairs of those would be quadratic, so they are packed into blocks
instead, and two blocks with a common signature count all their overlaps in one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from millwatch.functions.measures import sum_measure
from millwatch.operators.components import union_roots
from millwatch.operators.timeline import Timeline
from millwatch.session import configure_worker_imports, materialize

# A set takes up a place in its block for every this many items, which bounds a block's memory.
_ITEMS_PER_PLACE = 1024
_ITEMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class LinkRule:
    """A link needs ``min_shared`` common items, two or more, that are ``min_share`` of the items in either set."""

    min_shared: int = 2
    min_share: Fraction = Fraction(1, 10)

    def __post_init__(self) -> None:
        if self.min_shared < 2:
            raise ValueError("a link needs at least two common items")

    def holds(self, shared, size_a, size_b):
        """A test of columns or of numpy arrays."""
        part, whole = self.min_share.as_integer_ratio()
        return (shared >= self.min_shared) & (
            shared * whole >= (size_a + size_b - shared) * part
        )

    def fewest_shared(self, size: Column) -> Column:
        """What a set of this ``size`` shares at least with any set that it is linked to."""
        by_share = ceil(size * self.min_share.numerator / self.min_share.denominator)
        return greatest(by_share, lit(self.min_shared))


def find_similar_sets(
    sets: DataFrame, rule: LinkRule, max_listed: int, block_size: int
) -> DataFrame:
    """Rows of ``key``, ``partners`` and ``tied_to`` for the links between different materialized ``sets``.

    A set has a text ``key``, a ``weight``, ``items`` in an order that all sets share, best the rarest first, and a
    ``size``, which may count further items that match nothing. A key's ``partners`` add up to the weight of the sets
    that it is linked to, and the ties connect the same keys as those links do. A set with more than ``max_listed``
    candidates is dense; neither that nor ``block_size`` changes the result.
    """
    signed = shared_signatures(sets, rule, max_listed)
    pairs = candidate_pairs(signed, rule)
    for side in "ab":
        described = sets.select(
            col("key").alias(f"key_{side}"),
            struct("weight", "size", "items").alias(side),
        )
        pairs = pairs.join(described, f"key_{side}")
    linked = pairs.where(
        rule.holds(
            F.size(array_intersect("a.items", "b.items")), col("a.size"), col("b.size")
        )
    )
    listed = linked.selectExpr(
        "stack(2, key_a, b.weight, key_b, key_b, a.weight, NULL) AS (key, partners, tied_to)"
    )
    dense = signed.where("is_dense")
    return (
        listed
        if dense.isEmpty()
        else listed.union(_compare_in_blocks(sets, dense, rule, block_size))
    )


def shared_signatures(sets: DataFrame, rule: LinkRule, max_listed: int) -> DataFrame:
    """The signatures that have several ``holders``, each with whether its set ``is_dense``."""
    signatures = _signatures(sets, rule)
    holders = materialize(
        signatures.groupBy("signature")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    shared = materialize(signatures.join(holders, "signature"))
    density = shared.groupBy("key").agg(
        (F.sum(col("holders") - 1) > max_listed).alias("is_dense")
    )
    return materialize(shared.join(density, "key"))


def candidate_pairs(signed: DataFrame, rule: LinkRule) -> DataFrame:
    """Each ``key_a`` and ``key_b`` that ``shared_signatures`` leave a chance of a link, once, unless both are dense.

    The fewest items that the larger set must share give a common signature, and every further item gives another.
    """
    a, b = (signed.select("signature", struct("*").alias(side)) for side in "ab")
    sizes = col("size_a"), col("size_b")
    most_by_count = rule.fewest_shared(greatest(*sizes)) + col("signatures") - 1
    most_by_position = F.max(least("a.most_shared", "b.most_shared"))
    return (
        a.where(~col("a.is_dense"))
        .join(b, "signature")
        .where("b.is_dense OR a.key < b.key")
        .where("if(a.size >= b.size, a.is_own_deal, b.is_own_deal)")
        .groupBy(
            *[
                col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in ("key", "size")
                for side in "ab"
            ]
        )
        .agg(
            F.count("*").alias("signatures"), most_by_position.alias("most_by_position")
        )
        .where(rule.holds(least("most_by_position", most_by_count), *sizes))
        .select("key_a", "key_b")
    )


def _signatures(sets: DataFrame, rule: LinkRule) -> DataFrame:
    """A set is dealt into its own number of classes, and into every greater one that a larger partner might use.

    Two linked sets have a signature among their first ``classes + 1`` common items. Those and the items after it are
    the ``most_shared`` that the signature allows.
    """
    length = F.size("items")
    fewest = rule.fewest_shared(col("size"))
    own_level, last_level = (
        F.length(F.bin(count - 1)) - 1 for count in (fewest, length)
    )
    classes = expr("shiftleft(1, level)")
    return (
        sets.where(length >= fewest)
        .withColumn("level", explode(sequence(own_level, last_level)))
        .select(
            "key",
            "size",
            "level",
            length.alias("length"),
            posexplode("items").alias("at", "item"),
        )
        .withColumn("most_shared", least(classes + col("length") - col("at"), "length"))
        .where(col("most_shared") >= fewest)
        .groupBy("key", "size", "level", pmod(xxhash64("item"), classes))
        .agg(
            sort_array(collect_list(struct("at", "item", "most_shared"))).alias("alike")
        )
        .select("*", posexplode("alike").alias("preceded_by", "later"))
        .withColumn("earlier", explode(F.slice("alike.item", 1, col("preceded_by"))))
        .select(
            xxhash64("level", "earlier", "later.item").alias("signature"),
            "key",
            "size",
            "later.most_shared",
            (col("level") == own_level).alias("is_own_deal"),
        )
    )


def _compare_in_blocks(
    sets: DataFrame, signatures: DataFrame, rule: LinkRule, block_size: int
) -> DataFrame:
    """Sets are packed by their commonest signature, so that unrelated crowds fill blocks that never meet."""
    crowds = signatures.groupBy("key").agg(
        F.max(struct("holders", "signature"))["signature"].alias("crowd")
    )
    packed = materialize(
        Timeline.of(materialize(sets.join(crowds, "key")), [], ["crowd", "key"])
        .with_running(place=sum_measure(ceil(F.size("items") / _ITEMS_PER_PLACE)))
        .rows.select(
            "key",
            "weight",
            "size",
            "items",
            ceil(col("place") / block_size).alias("block"),
        )
    )
    schedule = materialize(
        signatures.join(packed.select("key", "block"), "key")
        .groupBy("signature")
        .agg(sort_array(collect_set("block")).alias("blocks"))
        .select("blocks")
        .distinct()
        .withColumn("guest", explode("blocks"))
        .select("guest", explode("blocks").alias("host"))
        .where("guest <= host")
        .distinct()
    )

    def attending_as(role: str):
        rows = packed.withColumnRenamed("block", role).join(schedule, role)
        return rows.toDF(*rows.columns).groupBy("guest", "host")

    configure_worker_imports(sets.sparkSession)
    meetings = attending_as("guest").cogroup(attending_as("host"))
    return meetings.applyInPandas(
        partial(_compare_block_pair, rule=rule),
        "key string, partners bigint, tied_to string",
    )


def _compare_block_pair(
    guests: pd.DataFrame, hosts: pd.DataFrame, rule: LinkRule
) -> pd.DataFrame:
    """One row for each side's linked sets, tied together as a forest. A block that meets itself counts a pair once."""
    guests = guests.sort_values("key")
    hosts = hosts.sort_values("key")
    shared = _intersection_sizes(guests["items"], hosts["items"])
    linked = rule.holds(
        shared, guests["size"].to_numpy()[:, None], hosts["size"].to_numpy()
    )
    if guests["guest"].iloc[0] == guests["host"].iloc[0]:
        linked = np.triu(linked, 1)
    keys = np.concatenate([guests["key"], hosts["key"]])
    partners = np.concatenate(
        [linked @ hosts["weight"].to_numpy(), guests["weight"].to_numpy() @ linked]
    )
    roots = union_roots(np.arange(len(keys)), np.argwhere(linked) + [0, len(guests)])
    return pd.DataFrame({"key": keys, "partners": partners, "tied_to": keys[roots]})[
        partners > 0
    ]


def _intersection_sizes(guests: pd.Series, hosts: pd.Series) -> np.ndarray:
    flat = [
        (np.repeat(np.arange(len(side)), side.map(len)), np.concatenate(side.tolist()))
        for side in (guests, hosts)
    ]
    common, shared = np.intersect1d(flat[0][1], flat[1][1]), np.zeros(
        (len(guests), len(hosts)), np.int64
    )
    for start in range(0, len(common), _ITEMS_PER_PRODUCT):
        columns = common[start : start + _ITEMS_PER_PRODUCT]
        marks = [np.zeros((count, len(columns)), np.float32) for count in shared.shape]
        for marked, (rows, items) in zip(marks, flat):
            among = np.isin(items, columns)
            marked[rows[among], np.searchsorted(columns, items[among])] = 1
        shared += (marks[0] @ marks[1].T).astype(np.int64)
    return shared
