"""Distributed Pfair scheduling of blocks (Baruah et al., 1996).

Block ``j`` (zero-based) of a source with share ``w`` is released at slot ``floor(j / w)`` and is
due before slot ``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest
deadline. After any number of slots ``t``, each source's block count differs from ``w * t`` by less
than one.

A slot's assignment depends on the pending blocks, at most one per source, and therefore on all
earlier slots. However, a range of slots can be summarized independently: some of the blocks it
releases always remain pending, while others compete by deadline with earlier blocks for the
remaining queue positions. Ranges are therefore summarized in parallel, a sequential pass over the
summaries computes each range's exact initial queue, and the ranges are then scheduled in parallel.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.llm.documents import map_rows
from studytrail.scratch import materialize
from studytrail.session import get_shuffle_partitions

_SUMMARY_SCHEMA = (
    "start bigint, stop bigint, surely_left array<int>, perhaps_left array<int>"
)
_QUEUE_SCHEMA = "start bigint, stop bigint, waiting array<int>"
_BLOCK_SCHEMA = (
    "source_no int, block bigint, release bigint, deadline bigint, slot bigint"
)

# (deadline, source, block index), so that blocks sort by earliest deadline.
Block = tuple[float, int, int]


class Pfair:
    """Pfair scheduler for sources indexed from 0.

    ``weights`` are positive integers of any size, and all arithmetic is exact.
    """

    def __init__(self, weights: Sequence[int]):
        self._weights = list(weights)
        self._total = sum(weights)

    def release(self, source: int, block_idx: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return block_idx * self._total // self._weights[source]

    def deadline(self, source: int, block_idx: int) -> int:
        """Return the exclusive upper bound on a block's slot."""
        return -(-(block_idx + 1) * self._total // self._weights[source])

    def released_before(self, source: int, slot: int) -> int:
        """Return the number of blocks that ``source`` releases before ``slot``."""
        return -(-slot * self._weights[source] // self._total)

    def blocks(self, spark: SparkSession, n_slots: int) -> DataFrame:
        """Materialize each ``slot`` with ``source_no``, ``block``, ``release`` and ``deadline``.

        Deadline ties go to the lower source index. The result is independent of the task count.
        """
        n_partitions = get_shuffle_partitions(spark)
        range_size = n_slots // n_partitions + 1
        slot_ranges = spark.range(0, n_slots, range_size, n_partitions).select(
            F.col("id").alias("start"),
            F.least(F.col("id") + range_size, F.lit(n_slots)).alias("stop"),
        )
        summaries = map_rows(slot_ranges, self.summarize, _SUMMARY_SCHEMA)
        # A single partition is safe: there is one row per task, regardless of the mix length.
        sorted_summaries = summaries.repartition(1).sortWithinPartitions("start")
        queues = map_rows(sorted_summaries, self.chain, _QUEUE_SCHEMA)
        return materialize(
            map_rows(queues.repartition(n_partitions), self.fill, _BLOCK_SCHEMA)
        )

    def summarize(self, slot_ranges: Iterable[dict]) -> Iterator[dict]:
        """Add the sources with a block released in each range that must or may remain pending."""
        for slot_range in slot_ranges:
            always_pending = self._left_over(**slot_range, earlier_deadline=math.inf)
            maybe_pending = (
                self._left_over(**slot_range, earlier_deadline=-math.inf)
                - always_pending
            )
            yield slot_range | {
                "surely_left": sorted(always_pending),
                "perhaps_left": sorted(maybe_pending),
            }

    def chain(self, summaries: Iterable[dict]) -> Iterator[dict]:
        """Yield the sources ``waiting`` at the start of each range, given all summaries in order."""
        queue = []
        for summary in summaries:
            start, stop = summary["start"], summary["stop"]
            yield {
                "start": start,
                "stop": stop,
                "waiting": [source for _, source, _ in queue],
            }
            candidates = queue + self._last_released(summary["perhaps_left"], stop)
            queue = self._last_released(summary["surely_left"], stop)
            queue += heapq.nlargest(self._n_waiting(stop) - len(queue), candidates)

    def fill(self, queues: Iterable[dict]) -> Iterator[dict]:
        """Yield the block assigned to each slot, given each range's initial queue."""
        for slot_range in queues:
            start = slot_range["start"]
            stop = slot_range["stop"]
            queue = self._last_released(slot_range["waiting"], start)
            for slot, (deadline, source, block_idx) in enumerate(
                self._run(start, stop, queue), start
            ):
                yield {
                    "source_no": source,
                    "block": block_idx,
                    "release": self.release(source, block_idx),
                    "deadline": deadline,
                    "slot": slot,
                }

    def _run(self, start: int, stop: int, queue: list[Block]) -> Iterator[Block]:
        """Yield one block per slot, earliest deadline first, leaving pending ones in ``queue``."""
        next_indices = (
            self.released_before(source, start) for source in range(len(self._weights))
        )
        release_heap = sorted(
            (self.release(*block), *block) for block in enumerate(next_indices)
        )
        for slot in range(start, stop):
            while release_heap[0][0] <= slot:
                _, source, block_idx = release_heap[0]
                heapq.heapreplace(
                    release_heap,
                    (self.release(source, block_idx + 1), source, block_idx + 1),
                )
                heapq.heappush(
                    queue, (self.deadline(source, block_idx), source, block_idx)
                )
            yield heapq.heappop(queue)

    def _left_over(self, start: int, stop: int, earlier_deadline: float) -> set[int]:
        """Return the sources with a block released in the range and still pending at ``stop``.

        Assumes that all blocks pending at ``start`` have the deadline ``earlier_deadline``.
        """
        placeholder = (earlier_deadline, -1, -1)
        queue = [placeholder] * self._n_waiting(start)
        deque(self._run(start, stop, queue), maxlen=0)
        return {source for _, source, _ in set(queue) - {placeholder}}

    def _last_released(self, sources: Iterable[int], slot: int) -> list[Block]:
        blocks = (
            (source, self.released_before(source, slot) - 1) for source in sources
        )
        return sorted((self.deadline(*block), *block) for block in blocks)

    def _n_waiting(self, slot: int) -> int:
        sources = range(len(self._weights))
        return sum(self.released_before(source, slot) for source in sources) - slot
