"""Count what each filter in a cascade removes, for every possible ordering of the filters.

A document's outcome under every ordering is determined by its *mask*, a bitmask of the filters it
fails. Each mask maps to a packed integer with one counter per ordering, step and outcome, so adding
two packed integers adds all their counters at once. Spark pre-aggregates document counts by part
and mask before the shuffle, which reduces a part of any size to a few hundred rows. The packed
integers for each part are then summed and unpacked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each document counter is as wide as Spark's own counts, so it cannot overflow into the next one.
_COUNTER_DTYPE = np.dtype("<i8")

# Seven filters produce 35,280 steps across all orderings; eight would produce 322,560.
_MAX_FILTERS = 7

_OUTCOMES = ("kept", "removed", "redundant", "unique_fails")


class PackedCounters:
    """Packed integer layout for a set of filters and tracked document ``categories``.

    A mask has one low bit per filter, followed by one higher bit per category.
    """

    def __init__(self, filters: Sequence[str], categories: Sequence[str] = ()):
        if not 0 < len(filters) <= _MAX_FILTERS:
            raise ValueError(f"an audit takes 1 to {_MAX_FILTERS} filters")
        self.outcomes = (*_OUTCOMES, *(f"{category}_lost" for category in categories))
        self._filters = np.array(filters)
        self._watched = len(categories)
        self._orders = np.array(list(permutations(range(len(filters)))))

    def of_mask(self, mask: int) -> int:
        """Return the packed counters for one document, with a 1 for each outcome that applies."""
        fails = (mask >> self._orders & 1).astype(bool)
        fail_counts = fails.cumsum(axis=1)
        removed = fails & (fail_counts == 1)
        fields = [
            fail_counts == 0,
            removed,
            fails & ~removed,
            fails & (fail_counts[:, -1:] == 1),
        ]
        category_bits = mask >> len(self._filters)
        fields += [
            removed & bool(category_bits >> bit & 1) for bit in range(self._watched)
        ]
        return int.from_bytes(np.array(fields, _COUNTER_DTYPE).tobytes(), "little")

    def unpacked(self, total: int) -> dict[str, np.ndarray]:
        """Unpack summed counters into report columns, with one row per ordering and step."""
        steps = self._orders.ravel()
        num_filters = len(self._filters)
        data = total.to_bytes(
            len(self.outcomes) * len(steps) * _COUNTER_DTYPE.itemsize, "little"
        )
        counts = np.frombuffer(data, _COUNTER_DTYPE).reshape(-1, len(steps))
        counts = dict(zip(self.outcomes, counts, strict=True))
        # Sum as Python integers, so a total too large for its column raises instead of wrapping.
        shapley = [
            sum(counts["removed"][steps == i].tolist()) for i in range(num_filters)
        ]
        separator = "" if all(len(name) == 1 for name in self._filters) else ","
        return {
            "filter_order": np.repeat(
                [*map(separator.join, self._filters[self._orders])], num_filters
            ),
            "step": np.tile(
                np.arange(1, num_filters + 1, dtype=np.int32), len(self._orders)
            ),
            **counts,
            "shapley": np.array(shapley, _COUNTER_DTYPE)[steps],
            "filter": self._filters[steps],
        }


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    categories: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the rows of ``df`` by ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps each filter name to the condition under which a row fails it. Each step reports
    the rows ``kept`` after it, the rows ``removed`` by it, the ``redundant`` rows that fail its
    ``filter`` but were removed earlier, and the ``unique_fails`` that fail no other filter. Each
    entry in ``categories`` adds a count of the removed rows in that category, e.g. ``good_lost`` for
    ``good``. ``shapley`` is the total the filter removes across all orderings, which equals its
    Shapley value times the number of orderings.

    Null conditions are treated as false, and a null part becomes the empty string. Every row is
    counted, including ties and duplicates, and only the columns used in the conditions are read. An
    empty input has no parts and produces an empty result.
    """
    categories = categories or {}
    counters = PackedCounters(list(filters), list(categories))
    conditions = enumerate([*filters.values(), *categories.values()])
    mask = sum(
        F.when(condition, 1 << bit).otherwise(0) for bit, condition in conditions
    )

    def build_report(mask_counts: pa.Table) -> pa.Table:
        total = sum(
            counters.of_mask(row["mask"]) * row["count"]
            for row in mask_counts.to_pylist()
        )
        report = pa.table(counters.unpacked(total))
        return report.add_column(
            0, "part", pa.repeat(mask_counts["part"][0], len(report))
        )

    count_fields = ", ".join(f"{name} long" for name in (*counters.outcomes, "shapley"))
    schema = (
        f"part string, filter_order string, step int, {count_fields}, filter string"
    )
    part_key = F.coalesce(part.cast("string"), F.lit("")).alias("part")
    histogram = df.groupBy(part_key, mask.alias("mask")).count()
    return histogram.groupBy("part").applyInArrow(build_report, schema)
