"""Streaming close-approach screening of state vectors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators import crowds, encounters
from skyledger.operators.encounters import Screening
from skyledger.sources.warehouse import Draft, Warehouse
from skyledger.streaming.commits import create_warehouse_writer

_PAIRS_TABLE = "screened_pairs"
_FAILURES_TABLE = "failed_objects"
_MEMBERS, _LINKS = "crowd_members", "crowd_links"


def maintain_close_approaches(
    states: DataFrame, warehouse: Warehouse, screening: Screening = Screening()
) -> DataStreamWriter:
    """Track each pair's closest approach. Time steps must arrive complete and in order.

    State vectors are not persisted. The job stores only failed objects, cluster membership, and one
    row per pair detected in each batch. Pair rows are appended and merged on read.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        failures = encounters.find_first_failures(batch)
        if _FAILURES_TABLE in draft:
            all_failures = failures.unionByName(draft[_FAILURES_TABLE])
            failures = all_failures.groupBy("norad_cat_id").agg(
                F.min("cutoff").alias("cutoff")
            )
        draft.replace(_FAILURES_TABLE, failures)

        cutoffs = draft[_FAILURES_TABLE]
        search = partial(encounters.encounters, screening=screening, cutoffs=cutoffs)
        members = (
            crowds.find_clusters(batch, cutoffs)
            if crowds.may_have_clusters(batch)
            else None
        )
        if members is None:
            batch_encounters = search(batch)
        else:
            batch_encounters, clusters = crowds.search_cluster_representatives(
                batch, members, search
            )
            draft.append(_MEMBERS, clusters.members)
            draft.append(_LINKS, clusters.links)
        draft.append(_PAIRS_TABLE, encounters.closest_per_pair(batch_encounters))

    return create_warehouse_writer(states, warehouse, "close_approaches", process_batch)


def read_current_approaches(warehouse: Warehouse) -> DataFrame:
    """Read the close approaches detected so far, excluding pairs since identified as co-moving."""
    version = warehouse.current()
    pairs = encounters.closest_per_pair(version[_PAIRS_TABLE])
    if _MEMBERS in version:
        pairs = crowds.CoMovingClusters(version[_MEMBERS], version[_LINKS]).apart(pairs)
    return encounters.close_approaches(pairs)
