"""Shard records through a fixed set of virtual slots, using only built-in Spark functions on the records.

Each record's key hashes permanently to one of a few thousand slots. A small, versioned map assigns slots to shards.
Rebalancing updates that map, so only the records in reassigned slots have to move.
"""

import heapq
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.frames import column
from forecourt.operators.skew import get_shuffle_partitions
from forecourt.sources.store import TableStore
from forecourt.workspace import materialize

SLOT_COUNT = 4_096


class SlotMap(NamedTuple):
    """One version of the slot-to-shard map.

    Attributes:
        shard_of_slot: the shard assigned to each slot.
        scattered: hot slots too large for a single shard. Their records are salted by id and rehashed over all slots.
    """

    version: int
    shard_count: int
    shard_of_slot: list[int]
    scattered: list[int]


class Sharder:
    """Assigns documents to shards of roughly equal byte size, using the slot maps stored in ``folder``.

    Documents with equal keys, including null, share a shard unless their slot is salted. Duplicate rows each count
    toward shard size.

    Args:
        key: the shard key. Defaults to the text, which co-locates exact duplicates.
        size: document size in bytes. Defaults to the UTF-8 length of the text (0 for null) plus one for a newline.
        slot_count: the number of slots in a new map. It cannot be changed later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Column | None = None,
        size: Column | None = None,
        slot_count: int = SLOT_COUNT,
    ):
        self._store = TableStore(spark, folder)
        self._key = F.col("text") if key is None else key
        size = (
            F.coalesce(F.octet_length("text"), F.lit(0)) + 1
            if size is None
            else F.coalesce(size, F.lit(0))
        )
        self._size = size.cast("bigint")
        self._slot_count = (
            len(self.slot_map().shard_of_slot) if self._store.version else slot_count
        )

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load a stored version of the slot map, defaulting to the latest."""
        if not self._store.version:
            raise LookupError(
                f"{self._store.folder} holds no slot map yet: rebalance first"
            )
        snapshot = self._store.at_version(version) if version else self._store
        return SlotMap(snapshot.version, **snapshot.notes)

    def rebalance(
        self, docs: DataFrame, shard_count: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Balance ``docs`` across ``shard_count`` shards by slot size, and commit the slot map if it changed.

        Slots keep their assignment until a shard deviates from the mean size by more than ``tolerance``.
        """
        if not 1 <= shard_count <= self._slot_count:
            raise ValueError(f"There can be 1 to {self._slot_count} shards")
        previous_map = (
            self.slot_map()
            if self._store.version
            else SlotMap(0, 0, [-1] * self._slot_count, [])
        )
        salted_slots, sizes = previous_map.scattered, self._slot_sizes(
            docs, previous_map.scattered
        )
        mean_load = sum(sizes) / shard_count
        if hot_slots := {
            slot for slot, size in enumerate(sizes) if size > mean_load
        }.difference(salted_slots):
            salted_slots = sorted(hot_slots.union(salted_slots))
            sizes = self._slot_sizes(docs, salted_slots)
        shard_of_slot = rebalance_slots(
            sizes, previous_map.shard_of_slot, shard_count, tolerance
        )
        if (shard_count, shard_of_slot, salted_slots) != previous_map[1:]:
            with self._store.commit() as commit:
                commit.notes.update(
                    shard_count=shard_count,
                    shard_of_slot=shard_of_slot,
                    scattered=salted_slots,
                )
        return self.slot_map()

    def assign(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns without a shuffle, replacing any existing ones."""
        slot_map = self.slot_map(version)
        with_slots = docs.withColumn("virtual_slot", self._slot(slot_map.scattered))
        shard_lookup = F.from_json(
            F.lit(json.dumps(slot_map.shard_of_slot)), "array<int>"
        )
        return with_slots.withColumn("shard", F.get(shard_lookup, "virtual_slot"))

    def _slot(self, salted_slots: Sequence[int]) -> Column:
        def hash_to_slot(*cols: Column) -> Column:
            return F.pmod(F.xxhash64(*cols), F.lit(self._slot_count)).cast("int")

        key_slot = hash_to_slot(self._key)
        return F.when(
            key_slot.isin(*salted_slots), hash_to_slot(self._key, F.col("doc_id"))
        ).otherwise(key_slot)

    def _slot_sizes(self, docs: DataFrame, salted_slots: Sequence[int]) -> list[int]:
        sizes = dict(
            docs.groupBy(self._slot(salted_slots)).agg(F.sum(self._size)).collect()
        )
        return [sizes.get(slot, 0) for slot in range(self._slot_count)]


def rebalance_slots(
    sizes: Sequence[int],
    previous_assignment: Sequence[int],
    shard_count: int,
    tolerance: float,
) -> list[int]:
    """Return the shard for each slot, changing ``previous_assignment`` only as much as needed.

    Slots without a valid shard are assigned, largest first, to the least loaded shard. Slots then move from the most
    loaded shard to the least loaded until all are within ``tolerance`` of the mean, or no move improves the balance.
    """
    slots_by_shard: list[set[int]] = [set() for _ in range(shard_count)]
    unassigned = []
    for slot, shard in enumerate(previous_assignment):
        if 0 <= shard < shard_count:
            slots_by_shard[shard].add(slot)
        elif sizes[slot]:
            unassigned.append(slot)
        else:
            slots_by_shard[slot % shard_count].add(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in slots_by_shard]

    load_heap = sorted(zip(loads, range(shard_count)))
    for slot in sorted(unassigned, key=sizes.__getitem__, reverse=True):
        shard = load_heap[0][1]
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    mean_load = sum(loads) / shard_count
    source_shards = set(range(shard_count))
    while source_shards:
        source, target = max(sorted(source_shards), key=loads.__getitem__), loads.index(
            min(loads)
        )
        excess, deficit = loads[source] - mean_load, mean_load - loads[target]
        if max(excess, deficit) <= tolerance * mean_load:
            break
        candidates = [
            slot
            for slot in sorted(slots_by_shard[source])
            if 0 < sizes[slot] < loads[source] - loads[target]
        ]
        if not candidates:
            source_shards.remove(source)
            continue
        slot = min(
            candidates,
            key=lambda candidate: abs(sizes[candidate] - min(excess, deficit)),
        )
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
    shard_of_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [shard_of_slot[slot] for slot in range(len(sizes))]


def add_shard_positions(sharded_docs: DataFrame, shard_count: int) -> DataFrame:
    """Add ``position``, a zero-based row number within each shard, in a deterministic pseudorandom order.

    Each shard is split into buckets that are numbered in parallel, each offset by the row count of the preceding
    buckets. Rows with the same id get adjacent positions. An existing ``position`` column is replaced.
    """
    bucket_count = -(
        -8 * get_shuffle_partitions(sharded_docs.sparkSession) // shard_count
    )
    sort_key = F.xxhash64("doc_id")
    bucketed = sharded_docs.select(
        F.struct(*map(column, sharded_docs.drop("position").columns)).alias("record"),
        "shard",
        "virtual_slot",
        sort_key.alias("order"),
        F.shiftright(F.shiftright(sort_key, 32) * bucket_count, 32).alias("lane"),
    )
    counts = bucketed.groupBy("shard", "lane").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    # Safe to broadcast: only a few rows per shuffle partition, regardless of data size.
    offsets = F.broadcast(
        materialize(
            counts.select("shard", "lane", offset.alias("start")), "lane-starts"
        )
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy("order", "virtual_slot")
        )
        - 1
    )
    return bucketed.join(offsets, ["shard", "lane"]).select(
        "record.*", (F.col("start") + index_in_bucket).alias("position")
    )
