"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. A single pass computes a sketch of each text: the size and digest of its shingle set, and its
   MinHash LSH buckets. Documents with identical sets are linked immediately, and only one
   representative is processed further.
2. The members of each bucket are compared with a *hub* rather than pairwise, giving a star graph of
   n edges instead of n^2 pairs. Every candidate edge is verified against the full sets.
3. A star misses the link between two members that are both dissimilar to the hub. So while a bucket
   still spans several components, its hubs are removed and new ones are selected from the members
   outside its largest component.

Pages that share only boilerplate would take many iterations to resolve. They are pruned up front,
with no loss of recall, by counting the shingles unique to each candidate. The few sets still
unresolved after the first iteration are re-bucketed by their rarest shingles (prefix filtering),
also with no loss of recall, unless that would require more comparisons.
"""

import hashlib
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    first,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from clickmill.llm.minhash import band_buckets, probe_order, shingle_sets, signatures
from clickmill.llm.texts import Columns, to_list_array, map_texts
from clickmill.operators.arrays import matrix_to_lists
from clickmill.operators.components import connected_components
from clickmill.operators.lookup import lookup_join
from clickmill.operators.ranking import top_n_per_group
from clickmill.operators.sizing import Sized, materialize, size_aggregates
from clickmill.storage.scratch import ScratchTables
from clickmill.storage.workspace import checkpoint, checkpoint_with_aggregates

# Maximum hubs per bucket in the second iteration. The limit doubles with each further iteration.
_MAX_HUBS_IN_LATER_ROUNDS = 128


@dataclass(frozen=True)
class SimilaritySettings:
    """Jaccard similarity threshold, shingle size and LSH banding parameters.

    A pair with similarity s shares no bucket with probability (1 - s^band_rows)^bands. With the
    defaults, that is two in a million at the threshold and less than one in 10^8 for s >= 0.8.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


DEFAULT_SIMILARITY = SimilaritySettings()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null texts and texts without words have no shingles or links. Long texts are not truncated.
    Rows with a null id are excluded. Rows that share an id are treated as one document, with the
    links of all its texts and the size of the largest. Other columns are ignored, and empty input
    gives empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").where(
        col("doc_id").isNotNull()
    )
    with ScratchTables(docs.sparkSession) as scratch:
        sketches = scratch.write(_compute_sketches(texts, similarity))
        distinct_sketches = scratch.write(
            sketches.groupBy("digest", "size").agg(
                F.min("doc_id").alias("node"),
                first("buckets").alias("buckets"),
                F.count("*").alias("copies"),
            )
        )
        representatives = materialize(
            distinct_sketches.where(col("copies") > 1).select("digest", "node")
        )
        exact_matches = lookup_join(
            sketches.select("digest", "doc_id"), {"digest": representatives}
        )

        members = scratch.write(_bucket_members(distinct_sketches))
        sets = scratch.write(_member_shingle_sets(texts, members, similarity))
        components = _link_by_stars(
            _with_shared_counts(members, sets, similarity),
            sets,
            exact_matches.select(col("doc_id").alias("a"), col("node").alias("b")),
            similarity,
            scratch,
        )
        return checkpoint(_assign_component_ids(sketches, components))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, breaking ties by greatest text.

    Rows with a null id are kept, as is one row for each id without words. All columns are preserved.
    """
    groups = near_duplicate_groups(docs, similarity)
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    representatives = keyed_docs.join(
        groups.where("kept").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = top_n_per_group(
        representatives, ["doc_id"], [desc("document.text")], 1
    )
    return deduplicated.select("document.*").union(docs.where(col("doc_id").isNull()))


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    probes = probe_order(similarity.bands * similarity.band_rows)

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "size": sets.sizes,
            "digest": _digests(sets.each()),
            "buckets": matrix_to_lists(
                band_buckets(signatures(sets, probes), similarity.bands)
            ),
        }

    schema = "doc_id bigint, size bigint, digest binary, buckets array<bigint>"
    return map_texts(texts, sketch_batch, schema)


def _digests(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each set, or null for an empty set so that it never matches."""
    digests = (
        hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None
        for shingles in sets
    )
    return pa.array(digests, pa.binary())


def _bucket_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return one row per bucket and distinct set, excluding singleton buckets."""
    members = distinct_sketches.where(col("size") > 0).select(
        explode("buckets").alias("bucket"),
        "node",
        "size",
        xxhash64("digest").alias("set_id"),
    )
    shared_buckets = (
        members.groupBy("bucket").count().where(col("count") > 1).select("bucket")
    )
    return lookup_join(members, {"bucket": materialize(shared_buckets)}, "left_semi")


def _member_shingle_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute shingle sets for bucket members only, to avoid storing them for every document."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        shingles = to_list_array(sets.hashes.view(np.int64), sets.sizes)
        return {
            "node": batch["node"],
            "digest": _digests(sets.each()),
            "shingles": shingles,
        }

    nodes = materialize(members.select("node").distinct())
    member_texts = texts.withColumnRenamed("doc_id", "node").join(
        nodes.hinted, "node", "left_semi"
    )
    sets = map_texts(
        member_texts,
        shingle_batch,
        "node bigint, digest binary, shingles array<bigint>",
    )
    return sets.select("node", xxhash64("digest").alias("set_id"), "shingles")


def _with_shared_counts(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add ``shared``, an upper bound on overlap, and drop members that cannot meet the threshold."""
    shingle_counts = (
        sets.select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("holders"))
    )
    unique_counts = shingle_counts.where(col("holders") == 1).groupBy("set_id").count()
    with_counts = lookup_join(members, {"set_id": materialize(unique_counts)}, "left")
    max_overlap = col("size") - coalesce("count", lit(0))
    return with_counts.where(
        similarity.is_reached(max_overlap, col("size"), max_overlap)
    ).select("bucket", "node", "size", max_overlap.alias("shared"))


def _link_by_stars(
    members: DataFrame,
    sets: DataFrame,
    known_edges: DataFrame,
    similarity: SimilaritySettings,
    scratch: ScratchTables,
) -> Sized:
    """Compute connected components over the known edges and all similar pairs within buckets."""
    singletons = members.withColumns({"component": col("node"), "is_stray": lit(True)})
    unresolved = materialize(singletons).packed()
    for iteration in count():
        hubs = _select_hubs(
            unresolved.frame,
            _MAX_HUBS_IN_LATER_ROUNDS << (iteration - 1) if iteration else 1,
        )
        stars = lookup_join(unresolved.frame.drop("is_stray"), {"bucket": hubs})
        verified_edges = scratch.write(
            _confirm(_edges(stars, similarity), sets, similarity)
        )
        components = connected_components(known_edges.union(verified_edges))

        non_hubs = stars.where(~array_contains(col("hubs.node"), col("node")))
        labelled = lookup_join(
            non_hubs.drop("hubs", "component"), {"node": components}, "left"
        )
        labelled = labelled.withColumn("component", coalesce("component", "node"))
        unresolved, pair_count = _find_unresolved_members(labelled, similarity)
        if iteration == 0 and unresolved.rows:
            prefix_members = _bucket_by_rarest_shingles(
                unresolved.frame, sets, similarity
            )
            prefix_unresolved, prefix_pair_count = _find_unresolved_members(
                prefix_members, similarity
            )
            unresolved = (
                prefix_unresolved if prefix_pair_count < pair_count else unresolved
            )
        if unresolved.rows == 0:
            return components
        known_edges = components.select(a="node", b="component").frame


def _find_unresolved_members(
    members: DataFrame, similarity: SimilaritySettings
) -> tuple[Sized, float]:
    """Return the members that may still link to another component in their bucket.

    ``is_stray`` flags members outside the bucket's largest component, so every missing edge has a
    flagged endpoint. Also returns the number of (flagged member, member) pairs within buckets.
    """
    mixed_buckets = members.groupBy("bucket").agg(
        when(F.min("component") != F.max("component"), F.min("size")).alias("smallest")
    )
    candidates = lookup_join(
        members, {"bucket": materialize(mixed_buckets.dropna()).packed()}
    ).where(similarity.is_reached(col("shared"), col("size"), col("smallest")))
    component_sizes = candidates.groupBy("bucket", "component").agg(
        F.count("*").cast("double").alias("members")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("members", "component"))["component"].alias("largest"),
        (F.sum("members") * (F.sum("members") - F.max("members"))).alias("work"),
    )
    unresolved_buckets, (pair_count, *size_stats) = checkpoint_with_aggregates(
        bucket_stats.where(col("work") > 0),
        F.sum("work"),
        *size_aggregates(bucket_stats.schema)
    )
    unresolved = lookup_join(
        candidates, {"bucket": Sized(unresolved_buckets, *size_stats).packed()}
    )
    is_outside_largest = (col("component") != col("largest")).alias("is_stray")
    return (
        materialize(unresolved.select(*members.columns, is_outside_largest)).packed(),
        pair_count,
    )


def _bucket_by_rarest_shingles(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Re-bucket members by each shingle that could be the rarest one they share with a match.

    This is prefix filtering: only that shingle and more frequent ones can be in both sets, which
    bounds the overlap. Boilerplate shingles sort last, where the bound prunes them.
    """
    nodes = materialize(members.select("node", "component").distinct()).packed()
    size = F.size("shingles").cast("bigint").alias("size")
    node_shingles = sets.join(nodes.hinted, "node").select("*", size)
    node_shingles = node_shingles.withColumn("bucket", explode("shingles")).drop(
        "shingles"
    )
    with_counts = lookup_join(
        node_shingles, {"bucket": materialize(node_shingles.groupBy("bucket").count())}
    )
    rank = dense_rank().over(
        Window.partitionBy("node", "set_id").orderBy("count", "bucket")
    )
    with_bounds = with_counts.select(
        "bucket", "node", "size", (col("size") - rank + 1).alias("shared"), "component"
    )
    max_overlap = col("shared")
    candidates = with_bounds.where(
        similarity.is_reached(max_overlap, col("size"), max_overlap)
    )
    return materialize(candidates).packed().frame


def _select_hubs(members: DataFrame, max_hubs: int) -> Sized:
    """Select each bucket's ``hubs``: the ``is_stray`` members with the fewest unique shingles.

    In a group of edited copies this picks the original, which overlaps most with each copy.
    """
    order_by = [col("size") - col("shared"), "size", "node"]
    hub_members = top_n_per_group(
        members.where("is_stray"), ["bucket"], order_by, max_hubs
    )
    hubs = collect_list(struct("node", "size", "shared", "component")).alias("hubs")
    return materialize(hub_members.groupBy("bucket").agg(hubs)).packed()


def _edges(stars: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the distinct (``node``, ``hub``) candidate pairs that could merge two components."""

    def is_candidate(hub: Column) -> Column:
        can_meet_threshold = similarity.is_reached(
            least("shared", hub.shared), col("size"), hub["size"]
        )
        return (hub.component != col("component")) & can_meet_threshold

    hubs = F.filter("hubs", is_candidate)["node"]
    return stars.select("node", explode(hubs).alias("hub")).distinct()


def _confirm(
    edges: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the edges (``a``, ``b``) whose full shingle sets meet the similarity threshold.

    The hub sets are joined last, when the rows already carry the node shingles, so that adaptive
    query execution detects a large star as a skewed partition and splits it.
    """
    hub_sets = sets.select(
        col("node").alias("hub"), col("shingles").alias("hub_shingles")
    )
    pairs = edges.join(sets.select("node", "shingles"), "node").join(hub_sets, "hub")
    shingle_cols = (
        array_intersect("shingles", "hub_shingles"),
        "shingles",
        "hub_shingles",
    )
    is_similar = similarity.is_reached(
        *(F.size(shingles).cast("bigint") for shingles in shingle_cols)
    )
    return pairs.where(is_similar).select(col("node").alias("a"), col("hub").alias("b"))


def _assign_component_ids(sketches: DataFrame, components: Sized) -> DataFrame:
    component_ids = components.frame.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labelled = lookup_join(components.frame, {"component": materialize(component_ids)})
    sizes = sketches.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    component_id = coalesce("component_id", "doc_id")
    return sizes.join(
        labelled.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )
