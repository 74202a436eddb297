"""Distributed suffix array with longest common prefixes (LCP), using only Spark expressions.

The input is a table of ``sequence``, ``position`` and an integer ``symbol``. Consecutive positions
form a string, which ends at a gap; ``first`` and ``last`` hold the bounds of each row's string.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Keys are deduplicated before every
sort and running totals are computed in two levels, so the suffixes that share a prefix never have
to fit in one task.
"""

from __future__ import annotations

from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import lookup, union_all
from skyledger.session import materialized

# Each suffix stores this many leading symbols (its head), which skips the first three doublings.
_HEAD_LENGTH = 8

# monotonically_increasing_id puts the row number in the low bits and the partition id above them.
_ROW_BITS = 33


def _sequence_window() -> Window:
    return Window.partitionBy("sequence", "first").orderBy("position")


def _assign_ordered_names(distinct_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a ``name`` id that increases with ``sort_cols`` and is consecutive within a partition."""
    sorted_df = distinct_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.withColumn("name", F.monotonically_increasing_id())


def _prefix_doubling_step(suffixes: DataFrame, depth: int) -> DataFrame:
    """Extend ranks that order the first ``depth`` symbols so that they order twice as many.

    A rank is an append-only array, so suffixes that have already ended keep their rank.
    """
    with_next_rank = suffixes.withColumn(
        "onward", F.lead("rank", depth).over(_sequence_window())
    )
    rank_pairs = (
        with_next_rank.filter(F.col("onward").isNotNull())
        .select("rank", "onward")
        .distinct()
    )
    return (
        with_next_rank.join(
            _assign_ordered_names(rank_pairs, "rank", "onward"),
            ["rank", "onward"],
            "left",
        )
        .withColumn("rank", F.array_compact(F.array_append("rank", F.col("name"))))
        .select(*suffixes.columns)
    )


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Add a ``rank`` that orders the suffixes at each position. Equal suffixes get equal ranks."""
    head = F.collect_list("symbol").over(
        _sequence_window().rowsBetween(0, _HEAD_LENGTH - 1)
    )
    pending = materialized(symbols.withColumn("rank", head).drop("symbol"))
    string_length = F.col("last") - F.col("first") + 1
    max_length = pending.agg(F.max(string_length)).first()[0] or 0
    ranked_dfs, depth = [], _HEAD_LENGTH
    while depth < max_length:
        ranked_dfs.append(pending.filter(string_length <= depth))
        pending = materialized(
            _prefix_doubling_step(pending.filter(string_length > depth), depth)
        )
        depth *= 2
    return union_all([*ranked_dfs, pending])


def _index_ranks(distinct_df: DataFrame) -> DataFrame:
    """Add a zero-based ``index`` in rank order. Only one count per partition is collected."""
    with_ids = materialized(_assign_ordered_names(distinct_df, "rank"))
    partition_id = F.shiftright("name", _ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")[
        partition_id
    ]
    return with_ids.withColumn(
        "index", partition_offset + F.col("name") % (1 << _ROW_BITS)
    ).drop("name")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, or 0 if either is null."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(
        F.array_position(F.array_append(is_equal, False), False) - 1, F.lit(0)
    )


def _compute_long_lcps(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the ``lcp`` of each ``origin`` and its predecessor ``before``, given equal heads.

    If both suffixes of a pair start one position earlier, their LCP is one greater. So only the
    last pair of each such chain is compared, one head at a time, up to the depth at which prefix
    doubling distinguished the two. This avoids quadratic cost on long repeats.
    """
    shift = (F.col("before.position") - F.col("origin.position")).alias("shift")
    aligned = pairs.select(
        "origin.*", F.col("before.sequence").alias("other"), shift, "bound"
    )
    diagonal_window = Window.partitionBy("sequence", "other", "shift").orderBy(
        "position"
    )
    chains = (
        aligned.withColumn(
            "link", F.col("position") - F.row_number().over(diagonal_window)
        )
        .groupBy("sequence", "other", "shift", "link")
        .agg(
            F.min("position").alias("start"),
            F.max("position").alias("end"),
            F.max_by("bound", "position").alias("bound"),
        )
    )
    probes = chains.withColumn(
        "offset", F.explode(F.expr(f"sequence(0, bound, {_HEAD_LENGTH})"))
    )
    probe_positions = probes.selectExpr(
        "struct(sequence, start, end) AS chain",
        "offset",
        "stack(2, sequence, end + offset, other, end + offset + shift) AS (sequence, position)",
    )
    heads = suffixes.select(
        "sequence", "position", F.slice("rank", 1, _HEAD_LENGTH).alias("head")
    )
    head_pair = F.collect_list("head")
    return (
        probe_positions.join(heads, ["sequence", "position"], "left")
        .groupBy("chain", "offset")
        .agg(
            _common_prefix_length(F.get(head_pair, 0), F.get(head_pair, 1)).alias(
                "shared"
            )
        )
        .filter(F.col("shared") < _HEAD_LENGTH)
        .groupBy("chain")
        .agg(F.min(F.col("offset") + F.col("shared")).alias("at_end"))
        .withColumn("position", F.explode(F.sequence("chain.start", "chain.end")))
        .selectExpr(
            "struct(chain.sequence, position) AS origin",
            "at_end + chain.end - position AS lcp",
        )
    )


def suffix_array(suffixes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per distinct suffix from ``rank_suffixes``, with its sorted ``index``.

    ``origin`` is the suffix's earliest sequence and position, ``length`` its number of symbols, and
    ``lcp`` the length of its common prefix with the previous suffix. ``passthrough_cols`` are
    preserved; they must be equal for equal suffixes.
    """
    entries = _index_ranks(
        suffixes.withColumn("length", F.col("last") - F.col("position") + 1)
        .groupBy("rank", "length", *passthrough_cols)
        .agg(F.min(F.struct("sequence", "position")).alias("origin"))
    )
    previous = entries.selectExpr(
        "index + 1 AS index",
        "rank AS rank_before",
        "origin AS before",
        "length AS length_before",
    )
    pairs = entries.join(previous, "index", "left")
    pairs = pairs.withColumn(
        "agreed", _common_prefix_length(F.col("rank"), F.col("rank_before"))
    )
    mismatch_depth = F.expr(
        f"shiftleft({2 * _HEAD_LENGTH}L, int(agreed) - {_HEAD_LENGTH})"
    )
    upper_bound = F.least("length", "length_before", mismatch_depth).cast("int")
    equal_head_pairs = pairs.filter(F.col("agreed") >= _HEAD_LENGTH)
    long_lcps = _compute_long_lcps(
        equal_head_pairs.withColumn("bound", upper_bound), suffixes
    )
    lcp = F.coalesce("lcp", "agreed").cast("int").alias("lcp")
    return materialized(
        pairs.join(long_lcps, "origin", "left").select(*entries.columns, lcp)
    )


def lcp_intervals(suffix_array_df: DataFrame, depths: Column) -> DataFrame:
    """For each suffix and each of its ``depths``, find the interval sharing a prefix that long.

    Returns the suffix's ``rank``, the earliest ``origin`` in the interval, and ``repeat_length``,
    the LCP of the whole interval. Suffixes that share a prefix of a requested depth must all list
    that depth in ``depths``.
    """
    block_id = F.expr(f"index div {max(isqrt(suffix_array_df.count()), 1)}")
    is_interval_start = F.col("lcp") < F.col("depth")
    exploded = suffix_array_df.withColumn("depth", F.explode(depths)).withColumns(
        {
            "block": F.struct("depth", block_id.alias("number")),
            "opening": F.when(is_interval_start, F.col("index")),
            "reach": F.when(is_interval_start, F.col("length")).otherwise(F.col("lcp")),
        }
    )
    depth_window = Window.partitionBy("block.depth").orderBy("block.number")
    carried_start = F.max("opening").over(
        depth_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = exploded.groupBy("block").agg(F.max("opening").alias("opening"))
    local_start = F.max("opening").over(Window.partitionBy("block").orderBy("index"))
    members = materialized(
        exploded.join(
            blocks.select("block", carried_start.alias("carried")), "block"
        ).select(
            F.struct("depth", F.coalesce(local_start, "carried").alias("start")).alias(
                "interval"
            ),
            *("rank", "origin", "reach"),
        )
    )
    intervals = members.groupBy("interval").agg(
        F.min("origin").alias("origin"), F.min("reach").alias("repeat_length")
    )
    return lookup(members.select("interval", "rank"), intervals, "interval").drop(
        "interval"
    )
