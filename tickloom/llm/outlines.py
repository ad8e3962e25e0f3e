"""Parse pages into outlines and extract the article by aligning each outline with its host's template.

An outline is the page's DOM tree with repeated siblings (paragraphs, list items, comments) merged into one node, so
pages with the same layout have the same structure regardless of length.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from tickloom.llm.dom import PROSE_TAGS, Block, Element, parse
from tickloom.llm.wrappers import TEXT, Match, Template, Wrapper, match_trees

_MAX_UNMERGED_SIBLINGS = 8
_LINK_DENSITY_THRESHOLD = 0.8
_MINOR_SHARE = 0.2
_LAYOUT_CHARS = 500
_ARTICLE_WORDS = frozenset("article content entry post story".split())


@dataclass(slots=True, eq=False)
class Node:
    """An outline node: ``repeats`` merged elements, or a leaf holding the text blocks directly inside them."""

    tag: str
    label: str
    repeats: int = 1
    children: list["Node"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    declared: set[str] = field(default_factory=set)
    chars: int = 0
    link_chars: int = 0
    constant: bool = False
    weight: float = 0.0

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def holds(self, *tags: str) -> bool:
        return any(node.tag in tags for node in self.walk())

    def value(self) -> int:
        return _hash("\n".join(block.text for block in self.blocks))

    def block_values(self) -> list[int]:
        return sorted({_hash(block.text) for block in self.blocks})

    def is_prose(self) -> bool:
        return self.tag == TEXT or self.tag in PROSE_TAGS


def parse_outline(html: str) -> Node:
    """Parse HTML into an outline, dropping hidden elements and those marked up as boilerplate."""
    root = _merge_elements([parse(html)])
    _drop_declared_boilerplate(root, root.chars, in_article=False)
    return root


def page_fingerprint(page: Node) -> int:
    """Hash all text in the outline, so duplicate pages get the same fingerprint."""
    return _hash(str([node.value() for node in page.walk() if node.blocks]))


def build_page_wrapper(page: Node) -> tuple[int, Wrapper]:
    """Return the page's shape hash and a wrapper built from this page alone."""

    def to_wrapper(node: Node) -> Wrapper:
        if node.blocks:
            return Wrapper(node.label, chars=node.chars)
        return Wrapper(
            node.label, children=[to_wrapper(child) for child in node.children]
        )

    return _hash(
        "".join(f"{node.label}/{len(node.children)}" for node in page.walk())
    ), to_wrapper(page)


def extract_article_text(page: Node, template: Template | None) -> str:
    """Return the text of the page region with the most variable content, excluding any template text inside it."""
    _assign_weights(page, template, template and match_trees(page, template))
    blocks = (
        block
        for node in _find_article_nodes(page)
        for block in _iter_content_blocks(node, _max_template_size(node))
    )
    return "\n".join(block.text for block in sorted(blocks))


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def _merge_elements(elements: list[Element]) -> Node:
    """Merge elements into one node, grouping named and prose children by label.

    Small groups of anonymous containers stay separate, since only their position distinguishes them.
    """
    groups = defaultdict(list)
    for element in elements:
        visible = [
            child
            for child in element.children
            if isinstance(child, Block) or not child.hidden
        ]
        anonymous = [child for child in visible if _is_anonymous_container(child)]
        tag_counts, seen = (
            (Counter(child.tag for child in anonymous), Counter())
            if anonymous
            else ({}, {})
        )
        for child in visible:
            if isinstance(child, Block):
                groups[TEXT].append(child)
            elif (
                _is_anonymous_container(child)
                and tag_counts[child.tag] <= _MAX_UNMERGED_SIBLINGS
            ):
                seen[child.tag] += 1
                groups[child.tag, seen[child.tag]].append(child)
            else:
                groups[child.tag, child.names].append(child)

    first = elements[0]
    children = [
        _make_leaf(group) if key == TEXT else _merge_elements(group)
        for key, group in groups.items()
    ]
    label = ".".join((first.tag, *first.names))
    return _update_totals(
        Node(
            first.tag,
            label,
            len(elements),
            children,
            declared=first.declared_furniture(),
        )
    )


def _is_anonymous_container(child: Element | Block) -> bool:
    return (
        isinstance(child, Element)
        and not child.names
        and child.tag not in PROSE_TAGS
        and child.tag != "section"
    )


def _make_leaf(blocks: list[Block]) -> Node:
    link_chars = sum(block.link_chars for block in blocks)
    return Node(
        TEXT,
        TEXT,
        blocks=blocks,
        chars=sum(len(block.text) for block in blocks) - link_chars,
        link_chars=link_chars,
    )


def _update_totals(node: Node) -> Node:
    node.chars = sum(child.chars for child in node.children)
    node.link_chars = sum(child.link_chars for child in node.children)
    return node


def _drop_declared_boilerplate(node: Node, page_chars: int, in_article: bool) -> None:
    in_article = in_article or node.tag in ("article", "main")
    node.children = [
        child
        for child in node.children
        if not _is_boilerplate(child, page_chars, in_article)
    ]
    for child in node.children:
        if child.children:
            _drop_declared_boilerplate(child, page_chars, in_article)
    _update_totals(node)


def _is_boilerplate(node: Node, page_chars: int, in_article: bool) -> bool:
    """Detect boilerplate from markup, with exceptions for article headlines and containers holding most of the page."""
    if not node.declared or node.holds("main"):
        return False
    if (
        node.declared == {"header"}
        and node.holds("h1")
        and (in_article or _ARTICLE_WORDS & {*node.label.split(".")})
    ):
        return False
    if node.tag in ("nav", "aside", "footer", "header") or 2 * node.chars <= page_chars:
        return True
    is_discussion = not node.declared.isdisjoint(
        ["comment", "comments", "replies", "related"]
    )
    is_page_form = node.tag == "form" and node.chars == page_chars > _LAYOUT_CHARS
    return not (
        node.holds("h1")
        or is_page_form
        or (node.holds("article") and not is_discussion)
    )


def _assign_weights(
    node: Node,
    template: Template | None,
    match: Match | None,
    in_running_text: bool = False,
) -> None:
    """Weight each node by its variable text length on this page and across the host, down-weighting record lists."""
    aligned = (
        {i: (template.children[j], child_match) for i, j, child_match in match.pairs}
        if template
        else {}
    )
    for index, child in enumerate(node.children):
        _assign_weights(
            child,
            *aligned.get(index, (None, None)),
            in_running_text=node.tag in ("p", "div", "body"),
        )
    if node.blocks:
        node.constant = (
            bool(template and template.constants) and node.value() in template.constants
        )
        if template and template.refrains and not node.constant and in_running_text:
            node.blocks = [
                block
                for block in node.blocks
                if _hash(block.text) not in template.refrains
            ]
        node.weight = (
            0
            if node.constant
            else (node.chars + (template.mean_chars if template else node.chars)) / 2
        )
    else:
        node.constant = all(child.constant for child in node.children)
        node.weight = sum(
            child.weight / _records_per_parent(child, node) for child in node.children
        )


def _records_per_parent(child: Node, parent: Node) -> float:
    is_record = len(child.children) > 1 and child.tag in ("div", "li", "article")
    return max(1.0, child.repeats / parent.repeats) if is_record else 1.0


def _find_article_nodes(page: Node) -> list[Node]:
    """Find the article by descending into dominant containers, keeping the nodes from the headline up to the body."""
    articles = [node for node in page.walk() if node.tag == "article"]
    with_headline = [node for node in articles if node.holds("h1")]
    article = max(with_headline or articles, key=lambda node: node.weight, default=None)
    if article and (
        with_headline
        or (article.repeats == 1 and article.weight >= _MINOR_SHARE * page.weight)
    ):
        return [article]

    node, header_nodes = (
        next((node for node in page.walk() if node.tag == "main"), page),
        [],
    )
    while body := _find_dominant_container(node):
        preceding = [
            child
            for child in node.children[: node.children.index(body)]
            if not child.constant
        ]
        headline_index = next(
            (index for index, child in enumerate(preceding) if child.holds("h1")), None
        )
        if body.holds("h1"):
            header_nodes = []
        elif headline_index is not None:
            header_nodes = preceding[headline_index:]
        node = body
    return (
        [*header_nodes, node]
        if any(not part.constant for part in (*header_nodes, node))
        else []
    )


def _find_dominant_container(node: Node) -> Node | None:
    """Return the child container that dominates by weight, preferring one with a headline.

    Return None if the node has substantial prose of its own or the child is only a paragraph.
    """
    containers = [child for child in node.children if not child.is_prose()]
    prose_weight = sum(
        child.weight
        for child in node.children
        if child.is_prose() and child.tag != "h1"
    )
    with_headline = [
        child
        for child in containers
        if child.weight > _MINOR_SHARE * node.weight and _has_headline_and_prose(child)
    ]
    best = max(
        with_headline or containers,
        key=lambda child: child.weight / _records_per_parent(child, node),
        default=None,
    )
    if not best or node.repeats > 1 or prose_weight >= _MINOR_SHARE * node.weight:
        return None
    is_paragraph = (
        best.label == best.tag and sum(len(leaf.blocks) for leaf in best.walk()) == 1
    )
    return (
        best
        if not is_paragraph and (with_headline or 2 * best.weight > node.weight)
        else None
    )


def _has_headline_and_prose(container: Node) -> bool:
    return {"h1", "p"} <= {
        node.tag if node.tag == "h1" else node.label
        for node in container.walk()
        if not node.constant
    }


def _max_template_size(root: Node) -> float:
    """Return the size at which a constant node is no longer treated as template.

    In an ``<article>``, a node at least as long as all the variable text is the body, even if other pages repeat it
    under different headlines.
    """
    if root.tag != "article":
        return math.inf
    return sum(node.chars for node in root.walk() if node.blocks and not node.constant)


def _iter_content_blocks(node: Node, max_template_chars: float) -> Iterator[Block]:
    """Yield text blocks, skipping constant containers and menus.

    Plain elements are kept, since different articles may share a heading.
    """
    yield from node.blocks
    for child in node.children:
        is_plain = child.label == child.tag and child.tag not in ("div", "section")
        is_template = (
            child.constant
            and not is_plain
            and child.tag != "h1"
            and child.chars < max_template_chars
        )
        is_link_dense = child.link_chars > _LINK_DENSITY_THRESHOLD * (
            child.chars + child.link_chars
        )
        is_menu = (
            is_link_dense
            and (child.constant or not is_plain or child.tag in ("ul", "ol"))
            and not child.holds("h1")
        )
        if not (is_template or is_menu):
            yield from _iter_content_blocks(child, max_template_chars)
