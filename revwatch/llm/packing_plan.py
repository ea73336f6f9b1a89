"""Plan bin packing from a length histogram using linear grouping (de la Vega and Lueker, 1981).

1. Sort the large chunks by length, split them into groups of equal cardinality, and round each
   length up to its group's maximum.
2. Solve the configuration LP for these few sizes and round down to whole sequences.
3. Replace the rounded sizes with the actual lengths, which frees capacity.
4. Pack the small chunks, and any left over from rounding, with best-fit decreasing.

Sequences with identical layouts are stored as one run with a count, so the plan's size is bounded
by the capacity regardless of the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from revwatch.llm.configurations import solve_configuration_lp


class PackingScheme(NamedTuple):
    """Linear grouping parameters.

    Chunks longer than `small_share` of the capacity count as large and form up to `groups` groups.
    """

    small_share: float
    groups: int


# The first scheme has negligible rounding loss and suits a wide length distribution. The second
# optimises nearly all lengths jointly, which works better when a few lengths dominate.
PACKING_SCHEMES = (PackingScheme(1 / 3, 1024), PackingScheme(1 / 16, 128))


class Slot(NamedTuple):
    """The placement of chunks of one length with ranks in `[first_rank, end_rank)`.

    They fill consecutive sequences from `first_sequence`. Each sequence holds `per_sequence` of
    them, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Run(NamedTuple):
    """A group of sequences with identical `contents`, stored as (length, chunk count) pairs."""

    sequences: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def taking(self, n_sequences: int, length: int, per_sequence: int) -> "_Run":
        added = ((length, per_sequence),) if per_sequence else ()
        return _Run(
            n_sequences, self.room - length * per_sequence, self.contents + added
        )


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    schemes: Sequence[PackingScheme] = PACKING_SCHEMES,
) -> list[Slot]:
    """Return slots for a chunk length histogram, using the scheme with the fewest sequences."""
    plans = []
    for scheme in schemes:
        remaining = Counter(histogram)
        plans.append(
            _pack_best_fit(
                _pack_large_chunks(remaining, capacity, scheme), remaining, capacity
            )
        )
    return _build_slots(min(plans, key=lambda runs: sum(run.sequences for run in runs)))


def linear_groups(histogram: Mapping[int, int], groups: int) -> dict[int, Counter]:
    """Map each rounded size to counts of its actual lengths, merging groups with the same maximum."""
    cardinality = -(-sum(histogram.values()) // groups)
    size_classes = defaultdict(Counter)
    rounded_size = 0
    remaining_in_group = 0
    for length, count in sorted(histogram.items(), reverse=True):
        if n_added := min(remaining_in_group, count):
            size_classes[rounded_size][length] += n_added
        if count > n_added:
            rounded_size = length
            size_classes[rounded_size][length] += count - n_added
        remaining_in_group = (remaining_in_group - count) % cardinality
    return dict(size_classes)


def _pack_large_chunks(
    remaining: Counter, capacity: int, scheme: PackingScheme
) -> list[_Run]:
    """Pack large chunks into runs, subtracting the packed chunks from `remaining` in place."""
    large_counts = {
        length: n
        for length, n in remaining.items()
        if length > scheme.small_share * capacity
    }
    if not large_counts:
        return []
    size_classes = linear_groups(large_counts, scheme.groups)
    class_histograms = list(size_classes.values())
    demands = np.array([histogram.total() for histogram in class_histograms])
    runs = []
    for counts, n_bins in zip(
        *solve_configuration_lp(np.array(list(size_classes)), demands, capacity)
    ):
        config_runs = [_Run(int(n_bins + 0.01), capacity)] if n_bins + 0.01 >= 1 else []
        for i in np.repeat(np.arange(len(class_histograms)), counts):
            config_runs = [
                subrun
                for run in config_runs
                for subrun in _assign_actual_lengths(run, class_histograms[i])
            ]
        runs += [run for run in config_runs if run.contents]
    remaining.subtract(large_counts)
    for histogram in class_histograms:
        remaining.update(histogram)
    return runs


def _assign_actual_lengths(run: _Run, histogram: Counter) -> list[_Run]:
    """Assign one chunk to each sequence in `run`, decrementing `histogram` until it is exhausted."""
    subruns, n_unassigned = [], run.sequences
    for length, count in histogram.items():
        if n_assigned := min(n_unassigned, count):
            subruns.append(run.taking(n_assigned, length, 1))
            histogram[length] -= n_assigned
            n_unassigned -= n_assigned
    return [*subruns, run._replace(sequences=n_unassigned)] if n_unassigned else subruns


def _pack_best_fit(runs: list[_Run], remaining: Counter, capacity: int) -> list[_Run]:
    """Pack the remaining chunks with best-fit decreasing.

    Equal-length chunks are placed in bulk: a sequence stays their best fit until no more of them fit.
    """
    free_capacity = attrgetter("room")
    runs = sorted(runs, key=free_capacity)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(runs, length, key=free_capacity)
            run = (
                runs.pop(best_fit_index)
                if best_fit_index < len(runs)
                else _Run(count, capacity)
            )
            per_sequence = run.room // length
            n_placed = min(count, per_sequence * run.sequences)
            n_full, remainder = divmod(n_placed, per_sequence)
            n_partial = int(remainder > 0)
            for n_sequences, n_chunks in (
                (n_full, per_sequence),
                (n_partial, remainder),
                (run.sequences - n_full - n_partial, 0),
            ):
                subrun = run.taking(n_sequences, length, n_chunks)
                if subrun.sequences and subrun.contents:
                    insort(runs, subrun, key=free_capacity)
            count -= n_placed
    return runs


def _build_slots(runs: list[_Run]) -> list[Slot]:
    slots, next_rank = [], Counter()
    for run, first_sequence in zip(
        runs, accumulate((run.sequences for run in runs), initial=0)
    ):
        offset = 0
        for length, per_sequence in run.contents:
            end_rank = next_rank[length] + run.sequences * per_sequence
            slots.append(
                Slot(
                    length,
                    next_rank[length],
                    end_rank,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length], offset = end_rank, offset + length * per_sequence
    return slots
