"""Document fingerprinting with Merkle trees over sections and paragraphs, using only built-in DataFrame functions.

Each line is a paragraph. A section ends after a blank line, before a Markdown heading, and after about one paragraph
in eight, selected by hash. This content-defined chunking also splits plain prose, and keeps later sections stable
after an insertion. Each tree is stored in a single row, so building or comparing trees requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from inkstream.functions.arrays import array_sum, bind
from inkstream.llm.frames import unpack
from inkstream.llm.text import indices, null_to_empty, scan

_HEADING_PATTERN = r"^#{1,6}\s"
_BLANK_LINE_PATTERN = r"^\s*+$"
# Two of the 16 possible leading hex digits sort below this value, giving a boundary probability of 1/8.
_BOUNDARY_HASH_THRESHOLD = "2"


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text: a root with ``sections``, each containing ``paragraphs``.

    Every node has a SHA-256 ``hash`` and the ``start`` and exclusive ``end`` offsets of its text in code points.
    Roots are equal if and only if the texts are. Null is treated as an empty text, which has one empty paragraph.
    """

    def build_root(sections: Column) -> Column:
        return _build_parent_node("document", sections, "sections")

    return bind(
        split(null_to_empty(text), "\n"),
        lambda lines: bind(
            _build_paragraph_nodes(lines),
            lambda paragraphs: bind(
                _build_section_nodes(lines, paragraphs), build_root
            ),
        ),
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees, descending only into branches whose hashes differ.

    The result has ``removed`` (spans of paragraphs only in the old text), ``added`` (those only in the new text) and
    ``likeness`` (the fraction of both texts covered by shared paragraphs). Duplicate nodes are matched in document
    order. Moving a paragraph does not count as an edit, so ``likeness`` can be 1 even when the roots differ.
    """

    def diff_trees(trees: Column) -> Column:
        roots_differ = trees[0]["hash"] != trees[1]["hash"]
        sections = _find_unmatched_nodes(
            *(
                F.filter(trees[side]["sections"], lambda _: roots_differ)
                for side in range(2)
            )
        )
        paragraphs = bind(
            sections,
            lambda unmatched: _find_unmatched_nodes(
                *(flatten(unmatched[side]["paragraphs"]) for side in range(2))
            ),
        )
        return bind(paragraphs, lambda unmatched: summarize_diff(unmatched, trees))

    def summarize_diff(unmatched: Column, trees: Column) -> Column:
        similarity = 1 - _sum_node_lengths(flatten(unmatched)) / _sum_node_lengths(
            trees
        )
        return struct(
            similarity.alias("likeness"),
            _to_sorted_spans(unmatched[0]).alias("removed"),
            _to_sorted_spans(unmatched[1]).alias("added"),
        )

    return bind(array(old, new), diff_trees)


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add each text's ``tree`` and its root hash as ``fingerprint``, prepending ``prefix`` to both column names.

    Rows are processed independently, so duplicates and null ids pass through, and empty input returns no rows.
    """
    tree_col = f"{prefix}tree"
    return docs.withColumn(tree_col, build_merkle_tree(text_col)).withColumn(
        f"{prefix}fingerprint", col(tree_col)["hash"]
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two fingerprinted snapshots of a corpus without reading their texts.

    Returns ``doc_id`` and the fields of ``compare_trees`` for each document whose root hash changed. A document missing
    from one snapshot is treated as empty there. Rows with a null id are dropped, and each snapshot is deduplicated by
    id, keeping the row with the largest fingerprint.
    """

    def deduplicate_trees(snapshot: DataFrame, name: str) -> DataFrame:
        return (
            snapshot.filter(isnotnull("doc_id"))
            .groupBy("doc_id")
            .agg(max_by("tree", "fingerprint").alias(name))
        )

    old_tree, new_tree = (
        coalesce(name, build_merkle_tree(lit(""))) for name in ("old", "new")
    )
    changed = (
        deduplicate_trees(old, "old")
        .join(deduplicate_trees(new, "new"), "doc_id", "full")
        .filter(old_tree["hash"] != new_tree["hash"])
    )
    return unpack(changed, compare_trees(old_tree, new_tree)).drop("old", "new")


def _hash_node(level: str, content: Column) -> Column:
    """Hash a node's content prefixed with its level, so a paragraph cannot collide with a section or document."""
    return sha2(concat_ws(":", lit(level), content), 256).alias("hash")


def _build_parent_node(level: str, children: Column, children_field: str) -> Column:
    start = children[0]["start"]
    end = element_at(children, -1)["end"]
    return struct(
        _hash_node(level, children["hash"]),
        start.alias("start"),
        end.alias("end"),
        children.alias(children_field),
    )


def _build_paragraph_nodes(lines: Column) -> Column:
    def build_leaf(line: Column, next_start: Column) -> Column:
        end = next_start - 1
        return struct(
            _hash_node("paragraph", line),
            (end - length(line)).alias("start"),
            end.alias("end"),
        )

    return zip_with(
        lines, scan(transform(lines, lambda line: length(line) + 1)), build_leaf
    )


def _build_section_nodes(lines: Column, paragraphs: Column) -> Column:
    def is_section_end(i: Column) -> Column:
        before_heading = coalesce(get(lines, i + 1).rlike(_HEADING_PATTERN), lit(True))
        return (
            before_heading
            | lines[i].rlike(_BLANK_LINE_PATTERN)
            | (paragraphs[i]["hash"] < _BOUNDARY_HASH_THRESHOLD)
        )

    def split_sections(end_indices: Column) -> Column:
        def build_section(end_index: Column, i: Column) -> Column:
            start_index = coalesce(get(end_indices, i - 1) + 1, lit(0))
            section_paragraphs = transform(
                sequence(start_index, end_index), lambda j: paragraphs[j]
            )
            return bind(
                section_paragraphs,
                lambda children: _build_parent_node("section", children, "paragraphs"),
            )

        return transform(end_indices, build_section)

    return bind(F.filter(indices(size(lines)), is_section_end), split_sections)


def _find_unmatched_nodes(left: Column, right: Column) -> Column:
    """Match two node arrays one-to-one by hash and return the unmatched nodes of each."""

    def extract_unmatched(pairs: Column) -> Column:
        def only_in(side: str, other_side: str) -> Column:
            return F.filter(pairs, lambda pair: pair[other_side].isNull())[side]

        return array(only_in("ours", "theirs"), only_in("theirs", "ours"))

    paired = map_zip_with(
        _key_by_hash_occurrence(left),
        _key_by_hash_occurrence(right),
        lambda _, a, b: struct(a.alias("ours"), b.alias("theirs")),
    )
    return bind(map_values(paired), extract_unmatched)


def _key_by_hash_occurrence(nodes: Column) -> Column:
    """Return a map of nodes keyed by hash and occurrence index within that hash."""

    def build_map(sorted_nodes: Column) -> Column:
        run_starts = transform(
            sorted_nodes,
            lambda node, i: when(
                node["hash"] == get(sorted_nodes, i - 1)["hash"], 0
            ).otherwise(i),
        )
        keys = transform(
            scan(run_starts, greatest),
            lambda run_start, i: concat_ws(":", sorted_nodes[i]["hash"], i - run_start),
        )
        return map_from_arrays(keys, sorted_nodes)

    return bind(sort_array(nodes), build_map)


def _sum_node_lengths(nodes: Column) -> Column:
    """Return the total length of the nodes in code points, counting a line break after each."""
    return array_sum(
        transform(nodes, lambda node: node["end"] - node["start"] + 1), "bigint"
    )


def _to_sorted_spans(nodes: Column) -> Column:
    return sort_array(
        transform(
            nodes,
            lambda node: struct(node["start"].alias("start"), node["end"].alias("end")),
        )
    )
