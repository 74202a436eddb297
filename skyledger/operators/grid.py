"""Spatial self-join implemented as an equi-join on grid cells.

Each row is replicated to every cell that its bounding box covers. Two rows are neighbours if
their boxes share a cell; the caller then applies the exact distance filter. Both sides of the
join have the same plan, so Spark shuffles the replicated rows once and reuses the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.orbit import EQUATORIAL_RADIUS_KM
from skyledger.operators.frames import create_small_dataframe

Span = tuple[Column, Column]

# Pads every bounding box, so that rounding error cannot drop a pair exactly at the distance limit.
_MARGIN_KM = 1e-6

# Caps the broadcast list of skewed cells, at 16 bytes each. Cells beyond the cap are still joined
# in full without being split, but each holds less than 1 in 100,000 of the rows.
_MAX_SPLIT_CELLS = 100_000

# Approximate number of rows sampled per block when estimating a cell's size.
_SAMPLES_PER_BLOCK = 16


def linear_span(centre: Column, radius_km: Column | float, cell_km: float) -> Span:
    """Return the first and last cell index within ``radius_km`` of ``centre`` along one axis."""
    radius_km = radius_km + _MARGIN_KM
    return F.floor((centre - radius_km) / cell_km), F.floor(
        (centre + radius_km) / cell_km
    )


def shell_span(inner_km: Column, outer_km: Column, shell_km: float) -> Span:
    """Return the first and last spherical shell index between two geocentric distances.

    Orbital altitude changes slowly, so thin shells separate most objects that share a cell. Shells
    are ``shell_km`` thick at the surface and widen with the square of the distance. This bounds
    the number of shells, and therefore a row's replication factor, for any input values.
    """

    def shell_index(radius: Column) -> Column:
        return F.floor(
            -(EQUATORIAL_RADIUS_KM**2 / shell_km)
            / F.greatest(radius, F.lit(EQUATORIAL_RADIUS_KM))
        )

    return shell_index(F.nanvl(inner_km - _MARGIN_KM, F.lit(0.0))), shell_index(
        outer_km + _MARGIN_KM
    )


@dataclass(frozen=True)
class Grid:
    """Spatial grid for rows that have a unique ``key`` within their ``group`` and cover ``spans``.

    A task takes about a second to compare all pairs from two blocks of ``block_rows`` rows.
    """

    key: str
    group: str
    spans: Sequence[Span]
    block_rows: int = 4096

    def crowded_cells(self, df: DataFrame) -> list[tuple[int, int]]:
        """Return the largest cells that exceed one block, each with its block count.

        Sizes are estimated from a sample of the keys. ``df`` does not need to be cleaned first:
        this list only affects how the join is partitioned, never its result.
        """
        sample_modulus = max(self.block_rows // _SAMPLES_PER_BLOCK, 1)
        estimated_size = F.approx_count_distinct(self.key, rsd=0.1) * sample_modulus
        return (
            self._copies(df.filter(f"pmod(hash({self.key}), {sample_modulus}) = 0"))
            .groupBy("_cell")
            .agg(F.ceil(estimated_size / self.block_rows).alias("_blocks"))
            .filter("_blocks > 1")
            .orderBy(F.desc("_blocks"), "_cell")
            .take(_MAX_SPLIT_CELLS)
        )

    def neighbours(
        self,
        df: DataFrame,
        skewed_cells: Sequence[tuple[int, int]],
        partitions: int | None = None,
    ) -> DataFrame:
        """Return each pair of rows in the same group whose spans overlap on every axis, once.

        The join sides are aliased ``a`` and ``b``, with the smaller key in ``a``. To avoid
        duplicates, a pair that shares several cells is kept only in the first: the cell in which,
        on each axis, one of the two bounding boxes starts.
        """
        # Making the numeric columns non-nullable halves the join time per pair.
        replicated_df = self._copies(df.fillna(0))
        # Keep the cell as the only equi-join key, so that the join can use radix sort.
        join_condition = f"""a._cell = b._cell AND a.{self.key} < b.{self.key}
            AND (a._first | b._first) = {(1 << len(self.spans)) - 1}
            AND (a.{self.group} ^ b.{self.group}) = 0"""
        if skewed_cells:
            replicated_df = self._split(replicated_df, skewed_cells)
            join_condition = f"{join_condition} AND a._side + b._side = 0"
        if partitions:
            replicated_df = replicated_df.repartition(partitions, "_cell")
        # The hint prevents a broadcast join, as Spark's size estimate ignores the replication.
        return (
            replicated_df.alias("a")
            .hint("merge")
            .join(replicated_df.alias("b"), F.expr(join_condition))
        )

    def _copies(self, df: DataFrame) -> DataFrame:
        """Explode rows by ``_cell``; ``_first`` is a bitmask of axes where the box starts there."""
        bounds = {}
        coordinates = []
        start_bits = []
        cell_count_expr = "1"
        for axis, (first, last) in enumerate(self.spans):
            bounds |= {f"_from{axis}": first, f"_cells{axis}": last - first + 1}
            # Decode the replica index as a mixed-radix number whose digits are per-axis offsets.
            offset_expr = f"_copy div ({cell_count_expr}) % _cells{axis}"
            coordinates.append(f"_from{axis} + {offset_expr}")
            start_bits.append(f"if({offset_expr} = 0, {1 << axis}, 0)")
            cell_count_expr += f" * _cells{axis}"
        return (
            df.withColumns(bounds)
            .selectExpr("*", f"explode(sequence(0, {cell_count_expr} - 1)) AS _copy")
            .selectExpr(
                *df.columns,
                f"xxhash64({self.group}, {', '.join(coordinates)}) AS _cell",
                f"{' | '.join(start_bits)} AS _first",
            )
        )

    def _split(
        self, replicated_df: DataFrame, skewed_cells: Sequence[tuple[int, int]]
    ) -> DataFrame:
        """Salt each skewed cell into sub-cells that together produce each of its pairs once.

        Rows are hashed into blocks, with one sub-cell for each pair of blocks and one for each
        block paired with itself. ``_side`` is 0 in the latter and otherwise -1 or 1, so a pair
        belongs to a sub-cell if its sides sum to 0.
        """
        block_counts_df = create_small_dataframe(
            replicated_df.sparkSession, skewed_cells, "_cell long, _blocks long"
        )
        return (
            replicated_df.join(F.broadcast(block_counts_df), "_cell", "left")
            .selectExpr(
                "*",
                f"pmod(xxhash64({self.key}), coalesce(_blocks, 1)) AS _block",
                "explode(sequence(0, coalesce(_blocks, 1) - 1)) AS _other",
            )
            .selectExpr(
                "* EXCEPT (_cell, _blocks, _block, _other)",
                "xxhash64(_cell, least(_block, _other), greatest(_block, _other)) AS _cell",
                "int(_block > _other) - int(_block < _other) AS _side",
            )
        )
