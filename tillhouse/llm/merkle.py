"""Merkle trees over the paragraphs and sections of a text, built from native column expressions.

The leaves are paragraphs, delimited by line feeds. A section ends after a blank paragraph or one whose hash ends
in 0 or 8. These boundaries are content-defined rather than positional, so an insertion leaves later sections
unchanged. The root hashes the sections. Equal roots mean equal texts; when roots differ, only the differing
sections are traversed to find the edited paragraphs. Each paragraph also stores its phrase hashes, which locate
an edit more precisely, even in a text that is one long paragraph.

A null text is treated as empty, which is one empty paragraph. Rows are processed independently, so duplicate rows
produce duplicate trees and no text is shuffled. A text of n phrases takes O(n log n) time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    index_range,
    split_array_at,
    select_id_and_text,
    let,
    null_to_empty,
)
from tillhouse.operators.frames import union_all

# Hashes are the first 128 bits of SHA-256, in hexadecimal.
HASH_DIGITS = 32
SECTION_END_DIGITS = ("0", "8")

# Phrases are delimited by a space that follows ASCII punctuation.
PHRASE_BREAK = r" (?<=\p{Punct} )"

_PHRASE_HASH_BITS = 32
_SIDES = ("removed", "added")


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `tree` for every row. Stored trees can be compared without their texts."""
    trees = select_id_and_text(docs).select(
        "doc_id", build_merkle_tree("text").alias("tree")
    )
    return trees.select("doc_id", F.col("tree.hash").alias("fingerprint"), "tree")


def diff_fingerprints(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return documents whose roots differ between two `compute_fingerprints` results, with the `compare_trees` fields.

    `change` is `added`, `removed` or `edited`; the fields are null for the first two. Rows that share an id are
    deduplicated to the greatest root hash. Null is treated as a regular id, and identical corpora produce no rows.
    """
    sides = (
        trees.select("doc_id", F.col("tree").alias(side))
        for side, trees in (("old", old), ("new", new))
    )
    versions = (
        union_all(sides)
        .groupBy("doc_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    before, after = F.col("old"), F.col("new")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("edited")
    )
    edit = F.when(change == "edited", compare_trees(before, after))
    changed = versions.filter(~before["hash"].eqNullSafe(after["hash"]))
    return changed.select("doc_id", change.alias("change"), edit.alias("edit")).select(
        "doc_id", "change", "edit.*"
    )


def build_merkle_tree(text: Column | str) -> Column:
    """Build a struct of the text's root `hash`, `weight` and `sections`, each with a `hash` and `paragraphs`.

    A paragraph has a `hash`, a zero-based `number`, a `weight` (its length in code points plus one) and `phrases`.
    Each phrase is packed into a long, with its weight in the upper half and a 31-bit hash in the lower. That is
    enough to distinguish the phrases of two texts; text equality never depends on this hash.
    """

    def encode_phrase(phrase: Column) -> Column:
        return F.shiftleft(
            _content_weight(phrase), _PHRASE_HASH_BITS
        ) + F.shiftrightunsigned(F.crc32(phrase), 1)

    def build_paragraph(content: Column, index: Column) -> Column:
        phrases = F.transform(F.split(content, PHRASE_BREAK), encode_phrase).alias(
            "phrases"
        )
        return F.struct(
            _hash("paragraph", content),
            index.alias("number"),
            _content_weight(content).alias("weight"),
            phrases,
        )

    def build_section(paragraphs: Column) -> Column:
        return F.struct(
            _hash("section", F.array_join(paragraphs["hash"], "")),
            paragraphs.alias("paragraphs"),
        )

    def build_root(leaves: Column) -> Column:
        def is_section_start(index: Column) -> Column:
            previous = F.get(leaves, index - 1)
            return (
                (index == 0)
                | (previous["weight"] == 1)
                | F.right(previous["hash"], F.lit(1)).isin(*SECTION_END_DIGITS)
            )

        return let(
            F.transform(
                split_array_at(
                    leaves, F.filter(index_range(F.size(leaves)), is_section_start)
                ),
                build_section,
            ),
            lambda sections: F.struct(
                _hash("text", F.array_join(sections["hash"], "")),
                _sum_weights(leaves).alias("weight"),
                sections.alias("sections"),
            ),
        )

    return let(
        F.transform(F.split(null_to_empty(text), "\n"), build_paragraph), build_root
    )


def tree_similarity(old: Column, new: Column) -> Column:
    """Return the weighted Jaccard similarity of the two trees' phrase multisets.

    The result is 1 for equal texts and 0 if they share no phrase. Only the differing paragraphs are traversed.
    """

    def compute_similarity(paragraph_diff: Column) -> Column:
        removed_phrases = F.array_except(
            *(
                _encode_multiset(F.flatten(paragraph_diff[side]["phrases"]))
                for side in _SIDES
            )
        )
        return _weighted_jaccard(old, new, removed_phrases)

    return let(_diff_paragraphs(old, new), compute_similarity)


def compare_trees(old: Column, new: Column) -> Column:
    """Return the similarity (`likeness`) and the indices of the paragraphs `removed` from `old` and `added` in `new`.

    `removed_phrases` and `added_phrases` locate each edit by its `paragraph` index and its `phrase` index within it.
    Moving a paragraph or phrase is not an edit. For a repeated one, only the unmatched occurrences are edits.
    """

    def locate_phrases(paragraph: Column) -> Column:
        def add_position(phrase: Column, index: Column) -> Column:
            position = F.struct(
                paragraph["number"].alias("paragraph"), index.alias("phrase")
            )
            return F.struct(phrase.alias("hash"), position.alias("place"))

        return F.transform(paragraph["phrases"], add_position)

    def build_summary(paragraph_diff: Column) -> Column:
        return let(
            _diff_nodes(
                *(
                    F.flatten(F.transform(paragraph_diff[side], locate_phrases))
                    for side in _SIDES
                )
            ),
            lambda phrase_diff: F.struct(
                _weighted_jaccard(old, new, phrase_diff["removed"]["hash"]).alias(
                    "likeness"
                ),
                *(
                    F.sort_array(paragraph_diff[side]["number"]).alias(side)
                    for side in _SIDES
                ),
                *(
                    F.sort_array(phrase_diff[side]["place"]).alias(f"{side}_phrases")
                    for side in _SIDES
                ),
            ),
        )

    return let(_diff_paragraphs(old, new), build_summary)


def _diff_paragraphs(old: Column, new: Column) -> Column:
    """Diff the paragraphs of the sections that differ, short-circuiting if the root hashes are equal."""
    sections = (
        F.when(old["hash"] == new["hash"], F.array()).otherwise(tree["sections"])
        for tree in (old, new)
    )
    return let(
        _diff_nodes(*sections),
        lambda section_diff: _diff_nodes(
            *(F.flatten(section_diff[side]["paragraphs"]) for side in _SIDES)
        ),
    )


def _weighted_jaccard(old: Column, new: Column, removed_phrases: Column) -> Column:
    return F.aggregate(
        removed_phrases,
        F.lit(0).cast("long"),
        lambda acc, phrase: acc + F.shiftright(phrase, _PHRASE_HASH_BITS),
        lambda removed_weight: (old["weight"] - removed_weight)
        / (new["weight"] + removed_weight),
    )


def _encode_multiset(phrases: Column) -> Column:
    """Encode a phrase multiset as a set: the n-th duplicate of a phrase becomes its encoded value plus n."""

    def encode_duplicates(duplicates: Column) -> Column:
        starts = F.filter(
            index_range(F.size(duplicates)),
            lambda i: ~duplicates[i].eqNullSafe(F.get(duplicates, i - 1)),
        )
        return F.flatten(
            F.transform(
                split_array_at(duplicates, starts),
                lambda run: F.sequence(run[0] + 1, run[0] + F.size(run)),
            )
        )

    def append_encoded_duplicates(sorted_phrases: Column) -> Column:
        return F.concat(
            sorted_phrases,
            let(
                F.filter(
                    sorted_phrases,
                    lambda phrase, i: phrase == F.get(sorted_phrases, i - 1),
                ),
                encode_duplicates,
            ),
        )

    return let(F.sort_array(phrases), append_encoded_duplicates)


def _hash(level: str, content: Column) -> Column:
    """Hash `content` prefixed with its tree level, so that a paragraph cannot be mistaken for a section."""
    return F.left(
        F.sha2(F.concat(F.lit(f"{level}:"), content), 256), F.lit(HASH_DIGITS)
    ).alias("hash")


def _content_weight(content: Column) -> Column:
    """Return the length plus one for the separator, so a paragraph's weight is the sum of its phrase weights."""
    return F.length(content).cast("long") + 1


def _sum_weights(paragraphs: Column) -> Column:
    return F.aggregate(
        paragraphs["weight"], F.lit(0).cast("long"), lambda acc, weight: acc + weight
    )


def _diff_nodes(old: Column, new: Column) -> Column:
    """Return the `removed` and `added` nodes by sorting both sides together and matching equal hashes one to one."""

    def tag_nodes(nodes: Column, is_new: bool) -> Column:
        return F.transform(
            nodes,
            lambda node: F.struct(
                node["hash"].alias("hash"),
                F.lit(is_new).alias("is_new"),
                node.alias("node"),
            ),
        )

    def slice_unmatched(run: Column) -> Column:
        """Return the unmatched entries in a run of equal hashes, where old nodes sort before new ones."""
        size = F.size(run)
        n_old = F.size(F.array_remove(run["is_new"], True))
        unmatched = F.slice(
            run,
            F.when(2 * n_old > size, size - n_old).otherwise(2 * n_old) + 1,
            F.abs(size - 2 * n_old),
        )
        return F.when(size == 1, run).otherwise(unmatched)

    def find_unmatched(entries: Column) -> Column:
        starts = F.filter(
            index_range(F.size(entries)),
            lambda i: ~entries[i]["hash"].eqNullSafe(F.get(entries, i - 1)["hash"]),
        )
        return F.flatten(F.transform(split_array_at(entries, starts), slice_unmatched))

    def split_by_side(entries: Column) -> Column:
        return F.struct(
            F.filter(entries, lambda entry: ~entry["is_new"])["node"].alias("removed"),
            F.filter(entries, lambda entry: entry["is_new"])["node"].alias("added"),
        )

    return let(
        let(
            F.sort_array(F.concat(tag_nodes(old, False), tag_nodes(new, True))),
            find_unmatched,
        ),
        split_by_side,
    )
