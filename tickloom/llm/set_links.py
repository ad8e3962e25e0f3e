"""Exact Jaccard comparison of sets in bounded-size tiles, without materialising candidate pairs."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import ragged
from tickloom.operators.lookups import lookup_join

_LINKS_PER_BATCH = 10_000


class _Entry(NamedTuple):
    tile: int
    is_probe: bool
    component: int
    elements: np.ndarray


def find_verified_links(
    tiles_df: DataFrame, sets_df: DataFrame, percent: int
) -> DataFrame:
    """Compare each probe with every non-probe row in its tile, and link the components of similar sets.

    ``tiles_df`` has ``tile``, ``is_probe``, ``node`` and the node's current ``component``; ``sets_df`` has ``node``
    and ``shingles``. Each task holds one tile's probes in memory and streams the remaining rows. Returns component
    pairs (``probe``, ``other``), with only the links needed to connect sets that are at least ``percent`` similar.
    """
    joined_df = lookup_join(sets_df, tiles_df, ["node"], how="inner")
    entries_df = joined_df.select("tile", "is_probe", "component", "shingles")
    sorted_df = entries_df.repartition("tile").sortWithinPartitions(
        "tile", F.desc("is_probe")
    )
    return sorted_df.mapInArrow(
        partial(_link_tiles, percent=percent), "probe long, other long"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    links = []
    for _, entries in groupby(_iter_entries(batches), attrgetter("tile")):
        links.extend(
            {"probe": probe, "other": other}
            for probe, other in _link_tile(entries, percent)
        )
        if len(links) >= _LINKS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(links)
            links = []
    if links:
        yield pa.RecordBatch.from_pylist(links)


def _iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[_Entry]:
    for batch in batches:
        *keys, sets = batch.columns
        elements = np.split(sets.values.to_numpy(), sets.offsets.to_numpy())[1:-1]
        yield from map(_Entry, *(key.to_pylist() for key in keys), elements)


def _link_tile(entries: Iterator[_Entry], percent: int) -> Iterator[tuple[int, int]]:
    probes, index, parents = [], None, {}

    def find_root(component: int) -> int:
        while component in parents:
            grandparent = parents.get(parents[component], parents[component])
            parents[component], component = grandparent, grandparent
        return component

    for entry in entries:
        if entry.is_probe:
            probes.append(entry)
        elif probes:
            index = index or _ProbeIndex(probes)
            for probe in index.similar_components(entry.elements, percent):
                if find_root(probe) != find_root(entry.component):
                    parents[find_root(entry.component)] = find_root(probe)
                    yield probe, entry.component


class _ProbeIndex:
    """An inverted index of probe elements, stored as a sorted array, to intersect a set with all probes at once."""

    def __init__(self, probes: list[_Entry]):
        self._components = np.array([probe.component for probe in probes])
        self._sizes = np.array([len(probe.elements) for probe in probes])
        elements = np.concatenate([probe.elements for probe in probes])
        order = np.argsort(elements, kind="stable")
        self._elements, self._owners = (
            elements[order],
            ragged.parent_indices(self._sizes)[order],
        )

    def similar_components(self, elements: np.ndarray, percent: int) -> list[int]:
        starts, ends = (
            self._elements.searchsorted(elements, side) for side in ("left", "right")
        )
        intersection_sizes = np.bincount(
            self._owners[ragged.ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )
        return self._components[
            100 * intersection_sizes
            >= percent * (self._sizes + len(elements) - intersection_sizes)
        ].tolist()
