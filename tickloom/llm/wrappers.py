"""Wrapper induction: a wrapper is the tree shared by a host's pages, and a template adds its constant text.

Trees are aligned with simple tree matching (Yang, 1991). A single page is also a wrapper, and wrappers are
mergeable, so partial wrappers can be built in parallel.
"""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Container, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from xxhash import xxh3_64_intdigest

TEXT = "#text"


class Tree(Protocol):
    label: str
    children: list


class Match(NamedTuple):
    """A match of two subtrees: the matched node count and the ordered (left index, right index, child match) pairs."""

    size: int
    pairs: list[tuple[int, int, "Match"]]


def match_trees(left: Tree, right: Tree) -> Match:
    """Return the maximum top-down matching of same-label nodes under two roots, preserving sibling order.

    Only children with the same label are compared, which keeps wide trees cheap to match.
    """
    if not (left.children and right.children):
        return Match(1, [])
    indices_by_label = defaultdict(list)
    for j, right_child in enumerate(right.children):
        indices_by_label[right_child.label].append(j)

    # Best matchings so far as linked lists of pairs, sorted by last right index with strictly increasing sizes.
    ends, sizes, chains = [-1], [0], [None]
    for i, left_child in enumerate(left.children):
        for j in reversed(indices_by_label.get(left_child.label, ())):
            child_match = match_trees(left_child, right.children[j])
            pos = bisect_left(ends, j)
            size = sizes[pos - 1] + child_match.size
            if size > sizes[bisect_right(ends, j) - 1]:
                dominated = slice(pos, bisect_right(sizes, size))
                ends[dominated], sizes[dominated], chains[dominated] = (
                    [j],
                    [size],
                    [((i, j, child_match), chains[pos - 1])],
                )

    pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return Match(1 + sizes[-1], pairs[::-1])


@dataclass(slots=True)
class Wrapper:
    """A tree node that occurs in ``pages`` pages. For a leaf, ``chars`` is the total length of its non-link text."""

    label: str
    pages: int = 1
    chars: int = 0
    children: list["Wrapper"] = field(default_factory=list)

    @classmethod
    def from_json(cls, text: str) -> "Wrapper":
        def build(fields: list) -> Wrapper:
            return cls(*fields[:-1], [build(child) for child in fields[-1]])

        return build(json.loads(text))

    def to_json(self) -> str:
        return _to_compact_json(
            self, lambda node: [getattr(node, name) for name in Wrapper.__slots__]
        )

    def add_alike(self, other: "Wrapper") -> None:
        """Add the counts of a wrapper with an identical structure, in place."""
        self._add_counts(other)
        for child, other_child in zip(self.children, other.children):
            child.add_alike(other_child)

    def merge(self, other: "Wrapper") -> None:
        """Merge a wrapper of any structure into this one, keeping unmatched nodes."""
        self._merge(other, match_trees(self, other))

    def paths(self, path_hash: int = 0) -> Iterator[int]:
        """Yield the hash of each descendant's label path. Only nodes with the same path can match."""
        for child in self.children:
            yield (child_hash := _hash_path_step(path_hash, child.label))
            yield from child.paths(child_hash)

    def drop(self, excluded: Container[int], path_hash: int = 0) -> None:
        """Remove the nodes whose label path hash is in ``excluded``."""
        self.children = [
            child
            for child in self.children
            if _hash_path_step(path_hash, child.label) not in excluded
        ]
        for child in self.children:
            child.drop(excluded, _hash_path_step(path_hash, child.label))

    def leaf_places(self, page: "Wrapper") -> list[int | None]:
        """Return the position hash of the wrapper node aligned with each text leaf of ``page``, or None, in order."""

        def iter_positions(
            node: Wrapper, match: Match | None, position: int | None
        ) -> Iterator[int | None]:
            if node.label == TEXT:
                yield position
            aligned = (
                {
                    i: (child_match, _hash_path_step(position, j))
                    for i, j, child_match in match.pairs
                }
                if match
                else {}
            )
            for index, child in enumerate(node.children):
                yield from iter_positions(child, *aligned.get(index, (None, None)))

        return list(iter_positions(page, match_trees(page, self), 0))

    def template(
        self,
        text_hashes: Mapping[int, tuple[list[int], list[int]]] | None = None,
        position: int = 0,
    ) -> "Template":
        """Build a template, looking up each node's ``constants`` and ``refrains`` in ``text_hashes`` by position."""
        children = [
            child.template(text_hashes, _hash_path_step(position, i))
            for i, child in enumerate(self.children)
        ]
        constants, boilerplate = (text_hashes or {}).get(position, ([], []))
        return Template(
            self.label,
            constants,
            boilerplate,
            self.chars // max(self.pages, 1),
            children,
        )

    def _add_counts(self, other: "Wrapper") -> None:
        self.pages += other.pages
        self.chars += other.chars

    def _merge(self, other: "Wrapper", match: Match) -> None:
        self._add_counts(other)
        children, self_start, other_start = [], 0, 0
        for i, j, child_match in match.pairs:
            self.children[i]._merge(other.children[j], child_match)
            children += [
                *self.children[self_start:i],
                *other.children[other_start:j],
                self.children[i],
            ]
            self_start, other_start = i + 1, j + 1
        self.children = [
            *children,
            *self.children[self_start:],
            *other.children[other_start:],
        ]


class Template(NamedTuple):
    """A finalized wrapper used for extraction. A leaf holds the hashes of its ``constants`` or is a variable slot.

    ``refrains`` holds the hashes of boilerplate blocks that appear somewhere in that leaf on nearly every page.
    """

    label: str
    constants: list[int]
    refrains: list[int]
    mean_chars: int
    children: list["Template"]

    @classmethod
    def from_json(cls, text: str) -> "Template":
        def build(fields: list) -> Template:
            return cls(*fields[:-1], [build(child) for child in fields[-1]])

        return build(json.loads(text))

    def to_json(self) -> str:
        return _to_compact_json(self)


def _hash_path_step(parent_hash: int, step: str | int) -> int:
    return xxh3_64_intdigest(f"{parent_hash}/{step}".encode()) >> 1


def _to_compact_json(tree, serializer=None) -> str:
    return json.dumps(tree, default=serializer, separators=(",", ":"))
