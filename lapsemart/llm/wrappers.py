"""Extract the main text of web pages using per-host wrapper induction.

DOM trees are aligned into one wrapper using Yang's simple tree matching (1991). A wrapper node
(slot) with the same text on nearly all pages is part of the template. Slots whose text varies are
content, unless the markup identifies them as menus, adverts or comments, which also vary.

Each host has one wrapper, and all counts cover all of its distinct pages. Processing is distributed
across the cluster regardless of host size, and uses compact representations of the pages:

- A *signature* (``mark``) identifies a text by its length and hash.
- An *outline* is the tree of a page's candidate content, with texts replaced by signatures.
- A *layout* is the part of an outline that needs slots: headlines and the host's common texts.
  A text that appears on too few pages overall cannot be template text in any slot.

Pages are parsed twice, for induction and for extraction, to avoid storing their text in between.
"""

from __future__ import annotations

import json
from base64 import b64encode
from collections import Counter
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    map_from_entries,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from xxhash import xxh3_64_digest

from lapsemart.llm import dom
from lapsemart.llm.corpus import sanitize_text
from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.scratch import materialize

# Approximate batch size for merging a host's layouts. Merging repeats until one tree remains.
_TREES_PER_MERGE = 256

# Alignment weight of a text already seen in the slot, relative to a tag-only match.
_SAME_TEXT_WEIGHT = 100

# Without article markup, the article is the smallest slot enclosing the headline that holds this
# share of the non-template text, summed over all of the host's pages with such a headline.
_MAIN_SLOT_SHARE = 1 / 3

_SIGNATURE_PATTERN = r'"(\d+#[^"]+)"'

_encode_json = json.JSONEncoder(separators=(",", ":")).encode


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 32,
    template_share: float = 0.8,
    min_pages: int = 4,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    The text has one line per content block, in document order. If the page marks up an article or
    main section, content is limited to it. Without an article, link-heavy blocks are excluded, as
    are slots outside the main slot enclosing the headline.

    A block is template text if at least ``template_share`` of its host's pages, and at least
    ``min_pages``, have the same text in its slot. Duplicate pages count once, so their article is
    preserved. Hosts with too few pages are extracted using markup alone. Layouts are aligned with
    the host's wrapper in batches of about ``cohort_pages``, which affects parallelism, not output.

    Null, empty and content-free pages produce an empty text. Pages without a host do not share a
    template. Null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input returns no rows.
    """

    def extract_text(html: str, host: str, *wrapper_state: str | None) -> str:
        if host:
            return _decode_wrapper(*wrapper_state).extract(dom.parse(html))
        return extract_texts_from_trees([dom.parse(html)], template_share, min_pages)[0]

    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        lower(regexp_extract(sanitize_text("url"), "://([^/?#]*)", 1)).alias("host"),
        sanitize_text("html").alias("html"),
    )
    outlines = _deduplicate_outlines(pages.filter("host != ''"))
    threshold = greatest(lit(min_pages), template_share * F.count("*")).alias("needed")
    host_thresholds = materialize(outlines.groupBy("host").agg(threshold))
    layouts = _count_distinct_layouts(outlines, host_thresholds)
    wrappers = _with_template(
        _build_host_wrappers(layouts),
        _batch_trees(layouts, cohort_pages),
        host_thresholds,
    )
    wrappers = _with_varying_chars(wrappers, outlines)
    text = _apply_row_udf(
        extract_text, "html", "host", "tree", "template", "chars"
    ).alias("text")
    return skew_aware_join(pages, wrappers, ["host"]).select("page_id", "url", text)


def extract_texts_from_trees(
    trees: Sequence[list], template_share: float, min_pages: int
) -> list[str]:
    """Induce one wrapper from the trees and return the text it extracts from each."""
    outlines = {}
    for outline in sorted(map(_build_outline, trees), key=_encode_json):
        outlines.setdefault(
            tuple(block.mark for block in _get_outline_blocks(outline)), outline
        )
    threshold = max(min_pages, template_share * len(outlines))
    page_counts = Counter(
        signature for signatures in outlines for signature in set(signatures)
    )
    common_signatures = {
        signature for signature, count in page_counts.items() if count >= threshold
    }
    layouts = Counter(
        _encode_json(_layout(outline, common_signatures))
        for outline in outlines.values()
    ).items()

    wrapper = _Wrapper(_merge_trees(layouts))
    wrapper.template = {
        key for key, count in wrapper.count(layouts).items() if count >= threshold
    }
    for outline in outlines.values():
        wrapper.varying_chars.update(wrapper.measure(outline))
    return [wrapper.extract(tree) for tree in trees]


def _deduplicate_outlines(pages: DataFrame) -> DataFrame:
    """Build each page's ``outline`` and deduplicate by host and text content."""
    outline = _apply_row_udf(
        lambda html: _encode_json(_build_outline(dom.parse(html))), "html"
    ).alias("outline")
    content_hash = unhex(md5(array_join(_extract_signatures(), " ")))
    grouped = pages.select("host", outline).groupBy("host", content_hash)
    return materialize(
        grouped.agg(F.min("outline").alias("outline")).select("host", "outline")
    )


def _count_distinct_layouts(
    outlines: DataFrame, host_thresholds: DataFrame
) -> DataFrame:
    """Return each host's distinct non-empty layouts (``tree``) and their counts (``pages``)."""

    def build_layout(outline: str, common_signatures: str | None) -> str:
        return _encode_json(
            _layout(json.loads(outline), set(json.loads(common_signatures or "[]")))
        )

    signature = explode(array_distinct(_extract_signatures())).alias("key")
    occurrences = outlines.select("host", signature, lit(1).alias("value"))
    common_signatures = materialize(
        _collect_frequent_keys(occurrences, host_thresholds, "common")
    )
    return materialize(
        skew_aware_join(outlines, common_signatures, ["host"])
        .filter(isnotnull("common") | _has_unmarked_headline())
        .select("host", _apply_row_udf(build_layout, "outline", "common").alias("tree"))
        .groupBy("host", "tree")
        .agg(F.count("*").alias("pages"))
    )


def _build_host_wrappers(trees: DataFrame) -> DataFrame:
    """Merge each host's layouts into a single wrapper ``tree``."""
    tree = _apply_row_udf(
        lambda batch: _encode_json(_merge_trees(batch)), "trees"
    ).alias("tree")
    while True:
        merged = materialize(
            _batch_trees(trees, _TREES_PER_MERGE).select("host", "groups", tree)
        )
        if merged.filter("groups > 1").isEmpty():
            return merged.drop("groups")
        trees = merged.groupBy("host", "tree").agg(F.count("*").alias("pages"))


def _with_template(
    wrappers: DataFrame, batches: DataFrame, host_thresholds: DataFrame
) -> DataFrame:
    """Add ``template``: the (slot, signature) pairs meeting the host's threshold across batches."""
    counts = _apply_row_udf(
        lambda tree, batch: _encode_json(_decode_wrapper(tree).count(batch)),
        "tree",
        "trees",
    )
    slot_counts = skew_aware_join(batches, wrappers, ["host"]).select(
        "host", _explode_counts(counts)
    )
    return materialize(
        wrappers.join(
            _collect_frequent_keys(slot_counts, host_thresholds, "template"),
            "host",
            "left",
        )
    )


def _with_varying_chars(wrappers: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add ``chars``: the host's non-template character count for each slot enclosing a headline."""

    def count_chars(outline: str, *wrapper_state: str | None) -> str:
        return _encode_json(
            _decode_wrapper(*wrapper_state).measure(json.loads(outline))
        )

    char_counts = (
        skew_aware_join(outlines.filter(_has_unmarked_headline()), wrappers, ["host"])
        .select(
            "host",
            _explode_counts(_apply_row_udf(count_chars, "outline", "tree", "template")),
        )
        .groupBy("host", "key")
        .agg(F.sum("value").alias("value"))
        .groupBy("host")
        .agg(to_json(_collect_map("key", "value")).alias("chars"))
    )
    return materialize(wrappers.join(char_counts, "host", "left"))


def _collect_frequent_keys(
    counts: DataFrame, host_thresholds: DataFrame, name: str
) -> DataFrame:
    """Collect a JSON list per host of the keys whose total count meets the ``needed`` threshold."""
    totals = counts.groupBy("host", "key").agg(F.sum("value").alias("pages"))
    # Most texts appear on only one page, so filter them out before the join.
    candidates = materialize(
        totals.filter(col("pages") >= host_thresholds.agg(F.min("needed")).scalar())
    )
    frequent_keys = skew_aware_join(candidates, host_thresholds, ["host"]).filter(
        "pages >= needed"
    )
    return frequent_keys.groupBy("host").agg(to_json(collect_list("key")).alias(name))


def _batch_trees(trees: DataFrame, size: int) -> DataFrame:
    """Hash each host's trees into batches of about ``size``.

    In the output, ``trees`` maps each tree to its page count and ``groups`` is the batch count.
    """
    batch_counts = materialize(
        trees.groupBy("host").agg(ceil(F.count("*") / size).alias("groups"))
    )
    return (
        skew_aware_join(trees, batch_counts, ["host"])
        .groupBy("host", pmod(xxhash64("tree"), "groups").alias("group"), "groups")
        .agg(_collect_map("tree", "pages").alias("trees"))
    )


def _extract_signatures() -> Column:
    return regexp_extract_all("outline", lit(_SIGNATURE_PATTERN), 1)


def _has_unmarked_headline() -> Column:
    """Check for an ``h1`` outside an article. An outline with an article has no other content."""
    return col("outline").contains('"h1"') & ~col("outline").contains(dom.ARTICLE)


def _collect_map(key: str, value: str) -> Column:
    return map_from_entries(collect_list(struct(key, value)))


def _explode_counts(counts: Column) -> Column:
    return explode(from_json(counts, "map<string, long>"))


def _apply_row_udf(func: Callable[..., str], *columns: str) -> Column:
    @arrow_udf("string")
    def apply(*arrays: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*arrays))
        return pa.array((func(*row) for row in rows), pa.string())

    return apply(*columns)


class _Block(NamedTuple):
    """A text block with its signature and the path of node ids from the root to its node."""

    text: str
    mark: str
    path: tuple[int, ...]
    is_unmarked_headline: bool


class _Wrapper:
    """A host's final wrapper. Aligning a page does not mutate it, so slots match across tasks."""

    def __init__(self, tree: list) -> None:
        self._root, slots = WrapperNode(""), {}
        self._root.absorb(tree, [], slots)
        self._names = {slot: str(index) for index, slot in enumerate(slots.values())}
        self._common = {signature for slot in self._names for signature in slot.texts}
        self.template: set[str] = set()
        self.varying_chars: Counter[str] = Counter()

    def count(self, layouts: Iterable[tuple[str, int]]) -> Counter[str]:
        """Count pages per (slot, signature) pair across the given layouts."""
        counts = Counter()
        for layout_json, page_count in layouts:
            for node, slot in self._aligned(json.loads(layout_json)):
                if node[1]:
                    counts[f"{slot} {node[1]}"] += page_count
        return counts

    def measure(self, outline: list) -> Counter[str]:
        """Count the page's non-template characters in each slot enclosing its unmarked headline."""
        blocks, ancestor_slots = self._varying(outline, _get_outline_blocks(outline))
        char_counts = Counter()
        for block in blocks:
            for node_id in ancestor_slots.keys() & block.path:
                char_counts[ancestor_slots[node_id]] += int(
                    block.mark.partition("#")[0]
                )
        return char_counts

    def extract(self, tree: list) -> str:
        """Return a page's non-template text, limited to the main slot for an unmarked headline."""
        blocks, ancestor_slots = self._varying(
            tree, _find_candidate_blocks(tree, _mark)
        )
        min_chars = _MAIN_SLOT_SHARE * self.varying_chars[self._names[self._root]]
        if ancestor_slots and min_chars:
            *_, main_node_id = (
                node_id
                for node_id in ancestor_slots
                if self.varying_chars[ancestor_slots[node_id]] >= min_chars
            )
            blocks = [block for block in blocks if main_node_id in block.path]
        return "\n".join(block.text for block in blocks)

    def _varying(
        self, tree: list, blocks: list[_Block]
    ) -> tuple[list[_Block], dict[int, str]]:
        """Return non-template blocks and the ancestor slots of their sole unmarked headline, if any."""
        source_ids = {}
        layout = _prune_tree(tree, _select_landmarks(blocks, self._common), source_ids)
        slots = {source_ids[id(node)]: slot for node, slot in self._aligned(layout)}
        blocks = [
            b
            for b in blocks
            if f"{slots.get(b.path[-1])} {b.mark}" not in self.template
        ]
        headline_paths = [block.path for block in blocks if block.is_unmarked_headline]
        ancestors = headline_paths[0][:-1] if len(headline_paths) == 1 else ()
        return blocks, {
            node_id: slots[node_id] for node_id in ancestors if node_id in slots
        }

    def _aligned(self, layout: list) -> Iterable[tuple[list, str]]:
        """Yield (node, slot name) for each layout node that matches a wrapper slot."""
        stack = [(self._root, layout, self._root.match(layout)[1])]
        while stack:
            slot, node, pairs = stack.pop()
            yield node, self._names[slot]
            stack += [
                (slot.children[i], node[2][j], child_pairs)
                for i, j, child_pairs in pairs
            ]


class WrapperNode:
    """A wrapper node (slot) that counts how many aligned pages had each text at its position.

    Input nodes carry either a single text or, if they come from another wrapper, text counts.
    """

    def __init__(self, label: str) -> None:
        self.label = label
        self.texts: Counter[str] = Counter()
        self.children: list[WrapperNode] = []

    def as_tree(self) -> list:
        return [
            self.label,
            dict(self.texts),
            [child.as_tree() for child in self.children],
        ]

    def match(self, node: list) -> tuple[int, list[tuple]]:
        """Find the maximum-weight matching of equal labels that preserves order and parents.

        Uses simple tree matching. Returns the weight and the matched pairs, each as
        (child slot index, child node index, child pairs).
        """
        _, text, children = node
        weight = 1 + _SAME_TEXT_WEIGHT * sum(
            self.texts[value] for value in _to_text_counts(text)
        )
        if not (children and self.children):
            return weight, []
        children_weight, pairs = self._align(children)
        return weight + children_weight, pairs

    def absorb(
        self,
        node: list,
        pairs: list[tuple],
        slots_by_node_id: dict[int, WrapperNode],
        page_count: int = 1,
    ) -> None:
        """Merge a subtree into this slot, updating text counts and adding slots for unmatched nodes."""
        _, text, children = node
        slots_by_node_id[id(node)] = self
        for value, count in _to_text_counts(text).items():
            self.texts[value] += count * page_count
        matches = {
            node_index: (slot_index, child_pairs)
            for slot_index, node_index, child_pairs in pairs
        }
        merged, next_slot_index = [], 0
        for node_index, child in enumerate(children):
            slot_index, child_pairs = matches.get(node_index, (None, []))
            if slot_index is None:
                merged.append(WrapperNode(child[0]))
            else:
                merged += self.children[next_slot_index : slot_index + 1]
                next_slot_index = slot_index + 1
            merged[-1].absorb(child, child_pairs, slots_by_node_id, page_count)
        self.children = merged + self.children[next_slot_index:]

    def _align(self, nodes: list) -> tuple[int, list[tuple]]:
        # Each DP cell holds the best weight for two prefixes and its pairs as a linked list.
        prev_row = [(0, None)] * (len(nodes) + 1)
        for i, slot in enumerate(self.children):
            row = [prev_row[0]]
            for j, (diagonal, upper) in enumerate(pairwise(prev_row)):
                best = upper if upper[0] > row[-1][0] else row[-1]
                if slot.label == nodes[j][0]:
                    weight, child_pairs = slot.match(nodes[j])
                    if diagonal[0] + weight > best[0]:
                        best = diagonal[0] + weight, (diagonal[1], (i, j, child_pairs))
                row.append(best)
            prev_row = row
        (weight, backpointer), pairs = prev_row[-1], []
        while backpointer:
            backpointer, pair = backpointer
            pairs.append(pair)
        return weight, pairs[::-1]


def _to_text_counts(text: str | dict[str, int]) -> dict[str, int]:
    if isinstance(text, dict):
        return text
    return {text: 1} if text else {}


def _merge_trees(trees: Iterable[tuple[str, int]]) -> list:
    """Merge (JSON tree, page count) pairs into one tree, by descending page count and then size."""
    root = WrapperNode("")
    for tree_json, page_count in sorted(
        trees, key=lambda entry: (-entry[1], -len(entry[0]), entry[0])
    ):
        tree = json.loads(tree_json)
        root.absorb(tree, root.match(tree)[1], {}, page_count)
    return root.as_tree()


@lru_cache(maxsize=64)
def _decode_wrapper(
    tree: str | None, template: str | None = None, chars: str | None = None
) -> _Wrapper:
    wrapper = _Wrapper(json.loads(tree) if tree else ["", "", []])
    wrapper.template.update(json.loads(template or "[]"))
    wrapper.varying_chars.update(json.loads(chars or "{}"))
    return wrapper


def _mark(text: str) -> str:
    return f"{len(text)}#{b64encode(xxh3_64_digest(text.encode())).decode()}"


def _build_outline(tree: list) -> list:
    return _prune_tree(
        tree,
        {block.path: block.mark for block in _find_candidate_blocks(tree, _mark)},
        {},
    )


def _get_outline_blocks(outline: list) -> list[_Block]:
    """Return the blocks of an outline, whose texts are already signatures."""
    return _find_candidate_blocks(outline, str)


def _layout(outline: list, common_signatures: Container[str]) -> list:
    return _prune_tree(
        outline, _select_landmarks(_get_outline_blocks(outline), common_signatures), {}
    )


def _select_landmarks(
    blocks: list[_Block], common_signatures: Container[str]
) -> dict[tuple, str]:
    """Return layout entries by path: common signatures, and empty text for other headlines."""
    headlines = {block.path: "" for block in blocks if block.is_unmarked_headline}
    return headlines | {
        block.path: block.mark for block in blocks if block.mark in common_signatures
    }


def _prune_tree(
    tree: list, texts_by_path: Mapping[tuple, str], source_ids: dict[int, int]
) -> list:
    """Copy the tree, keeping only the given paths and setting the text at the end of each.

    Populates ``source_ids`` with a mapping from each copied node's id to its source node's id.
    """
    texts_by_node_id = {node_id: "" for path in texts_by_path for node_id in path}
    texts_by_node_id |= {path[-1]: text for path, text in texts_by_path.items()}

    def copy_node(node: list) -> list:
        children = [
            copy_node(child) for child in node[2] if id(child) in texts_by_node_id
        ]
        new_node = [node[0], texts_by_node_id.get(id(node), ""), children]
        source_ids[id(new_node)] = id(node)
        return new_node

    return copy_node(tree)


def _find_candidate_blocks(
    tree: list, signature_func: Callable[[str], str]
) -> list[_Block]:
    """Return the candidate content blocks in document order, based on the page's markup alone."""
    blocks_by_region = {dom.ARTICLE: [], dom.MAIN: [], "": []}

    def visit(node: list, path: tuple[int, ...], region: str) -> None:
        label, text, children = node
        if (
            label.endswith(dom.FURNITURE)
            or label == dom.LINKS
            and region != dom.ARTICLE
        ):
            return
        if label.endswith((dom.ARTICLE, dom.MAIN)) and region != dom.ARTICLE:
            region = label[label.index(":") :]
        path = (*path, id(node))
        if text:
            is_unmarked_headline = label == "h1" and region != dom.ARTICLE
            blocks_by_region[region].append(
                _Block(text, signature_func(text), path, is_unmarked_headline)
            )
        for child in children:
            visit(child, path, region)

    visit(tree, (), "")
    return next((blocks for blocks in blocks_by_region.values() if blocks), [])
