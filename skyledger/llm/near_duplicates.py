"""Near-duplicate detection: generate candidates with Order MinHash and verify them by alignment.

Identical texts are deduplicated into one *node*, and nodes are bucketed by their sketch keys.
Duplicate classes are the connected components of all near-duplicate pairs that share a bucket.
They are computed without enumerating every pair in each bucket:

1. Compare each bucket member with the bucket's most central member, its *pivot*. This connects a
   cluster of duplicates of any size with about one comparison per member.
2. In buckets that still hold several classes, prune members that cannot match another class.
   Counting shingles unique to a class eliminates buckets caused by boilerplate, and overlap with
   the pivot separates its cluster from related ones. Buckets that are still large then get a new
   pivot and repeat both steps.
3. Pair the remaining members outside a bucket's largest class with the other members. A bitmap
   bound rejects most of these pairs before their texts are fetched.

The bounds never reject a true pair, so the classes do not depend on the number of pivot rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import literal, named_columns
from skyledger.llm.columns import (
    column,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
    with_columns_evaluated_once,
)
from skyledger.llm.order_minhash import (
    FLOAT_TOLERANCE,
    SimilarityConfig,
    parity_bitmap,
    hash_word_sequences,
)
from skyledger.operators.frames import create_local_df, union_by_name
from skyledger.operators.graphs import component_labels
from skyledger.operators.lookups import join_large_lookup, join_splitting_hot_keys
from skyledger.operators.scratch import ScratchSpace, materialize

_INT64_LIST_TYPE = pa.list_(pa.int64())
_COMPARISON_TYPE = pa.struct({"overlap": pa.int32(), "is_near": pa.bool_()})
# One text comparison costs about as much as this many pairwise bitmap checks.
_MEETINGS_PER_COMPARISON = 256


def _compute_sketch(text: str, config: SimilarityConfig) -> Column:
    @F.arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_arrays = map(config.shingles, hash_word_sequences(texts))
        return pa.array(
            [config.sketch(shingles) for shingles in shingle_arrays], _INT64_LIST_TYPE
        )

    return sketch(text)


def _compute_shingle_profile(text: str, config: SimilarityConfig) -> Column:
    @F.arrow_udf("shingles array<bigint>, bitmap array<bigint>")
    def profile(texts: pa.Array) -> pa.Array:
        shingle_arrays = list(map(config.shingles, hash_word_sequences(texts)))
        shingles = pa.array(
            [values.view(np.int64) for values in shingle_arrays], _INT64_LIST_TYPE
        )
        bitmaps = pa.array(list(map(parity_bitmap, shingle_arrays)), _INT64_LIST_TYPE)
        return pa.StructArray.from_arrays([shingles, bitmaps], ["shingles", "bitmap"])

    return profile(text)


def _compare_texts(text: str, other_text: str, config: SimilarityConfig) -> Column:
    @F.arrow_udf("overlap int, is_near boolean")
    def compare(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        comparisons = map(
            config.compare, hash_word_sequences(texts), hash_word_sequences(other_texts)
        )
        return pa.array(list(comparisons), _COMPARISON_TYPE)

    return compare(text, other_text)


def _build_text_nodes(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text, with its row count (``uses``) and smallest document id."""
    return (
        rows.select("digest", "id", _compute_sketch("text", config).alias("sketch"))
        .groupBy("digest")
        .agg(
            *named_columns(uses="count(*)", first_id="min(id)", sketch="first(sketch)")
        )
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )


def _around_pivots(
    members: DataFrame, scratch: ScratchSpace, uses: DataFrame | None = None
) -> DataFrame:
    """Add each bucket's most central member as ``pivot``, and drop the pivot's own row."""
    pivots = members.groupBy("key").agg(
        *named_columns(pivot="max(struct(centrality, node)).node")
    )
    with_pivots = join_large_lookup(members, pivots, "key", uses=uses)
    return scratch.store(with_pivots.where("node <> pivot"))


def _get_bucket_members(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``key``, ``node`` and ``pivot`` for the non-pivot members of multi-node buckets.

    A member's ``centrality`` is the total size of its buckets. Within a cluster of duplicates, the
    original text scores highest.
    """
    entries = nodes.selectExpr("node", "explode(sketch) AS key")
    buckets = scratch.store(
        entries.groupBy("key").agg(*named_columns(uses="count(*)")).where("uses > 1")
    )
    members = scratch.store(
        join_large_lookup(entries, buckets, "key", "inner", uses=buckets).selectExpr(
            "key", "node", "sum(uses) OVER (PARTITION BY node) AS centrality"
        )
    )
    return _around_pivots(members, scratch, uses=buckets)


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``node`` and ``text`` for the nodes that share a bucket."""
    candidate_nodes = members.selectExpr(
        "explode(array(node, pivot)) AS node"
    ).distinct()
    candidate_digests = scratch.store(
        nodes.join(candidate_nodes, "node").select("digest", "node", "uses")
    )
    matched = join_large_lookup(
        rows,
        candidate_digests,
        "digest",
        "inner",
        uses=candidate_digests,
        spread_by="id",
    )
    return scratch.store(matched.select("node", "text").distinct())


def _verified(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the shingle ``overlap`` and ``is_near`` for materialized ``(src, dst)`` pairs."""
    pairs_with_texts = pairs
    for endpoint in ("src", "dst"):
        pairs_with_texts = join_splitting_hot_keys(
            pairs_with_texts,
            texts.toDF(endpoint, f"{endpoint}_text"),
            endpoint,
            uses=pairs.selectExpr(endpoint, "1 AS uses"),
            spread_by="src, dst",
        )
    comparison = _compare_texts("src_text", "dst_text", config).alias("comparison")
    return pairs_with_texts.select("src", "dst", comparison).select(
        "src", "dst", "comparison.*"
    )


def _verify_and_merge_pairs(
    labels: DataFrame,
    pairs: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Verify pairs and merge matching classes. Return the updated labels and comparison results."""
    verdicts, metrics = scratch.store_measuring(
        _verified(scratch.store(pairs), texts, config), links="count_if(is_near)"
    )
    if metrics["links"]:
        edges = [
            labels.toDF("src", "dst"),
            verdicts.where("is_near").select("src", "dst"),
        ]
        labels = component_labels(union_by_name(edges), scratch)
    return labels, verdicts


def _with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's class ``label``. Skew is bounded: a node has at most one row per sketch key."""
    return rows.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _filter_multi_class_buckets(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Filter materialized members to multi-class buckets, adding ``bucket_size`` and ``is_main``.

    ``is_main`` marks members of the bucket's largest class.
    """
    multi_class_buckets = scratch.store(
        members.groupBy("key", "label")
        .agg(*named_columns(members="count(*)"))
        .groupBy("key")
        .agg(*named_columns(uses="sum(members)", main="max(struct(members, label))"))
        .where("main.members < uses")
        .selectExpr("key", "uses", "main.label AS main_label")
    )
    return join_large_lookup(
        members, multi_class_buckets, "key", "inner", uses=multi_class_buckets
    ).selectExpr(
        "* EXCEPT (uses, main_label)",
        "uses AS bucket_size",
        "label = main_label AS is_main",
    )


def _build_shingle_profiles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the shingles and bitmap of each member and pivot. Pivot-only nodes get a null label."""
    node_labels = (
        members.selectExpr("stack(2, node, label, pivot, NULL) AS (node, label)")
        .groupBy("node")
        .agg(*named_columns(label="max(label)"))
    )
    return (
        texts.join(node_labels, "node")
        .select(
            "node", "label", _compute_shingle_profile("text", config).alias("profile")
        )
        .select("node", "label", "profile.*")
    )


def _filter_linkable_nodes(profiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the nodes with enough potentially ``shared`` shingles to match another class.

    A shingle unique to one class is subtracted only from the lowest and highest member nodes that
    contain it. This avoids a join and is exact for classes of one or two nodes. ``own`` counts the
    shingles that appear in no other member or pivot.
    """
    private_counts = (
        profiles.selectExpr(
            "nvl2(label, node, NULL) AS node", "label", "explode(shingles) shingle"
        )
        .groupBy("shingle")
        .agg(
            *named_columns(
                is_private="min(label) = max(label)",
                is_own="count(*) = 1",
                holders="array(min(node), max(node))",
            )
        )
        .where("is_private")
        .selectExpr("explode(array_distinct(holders)) AS node", "is_own")
        .groupBy("node")
        .agg(*named_columns(private="count(*)", own="count_if(is_own)"))
    )
    return (
        profiles.selectExpr("node", "bitmap", "size(shingles) AS size")
        .join(private_counts, "node", "left")
        .fillna(0, ["private", "own"])
        .selectExpr("node", "bitmap", "size", "own", "size - private AS shared")
        .where(f"shared >= {literal(config.threshold - FLOAT_TOLERANCE)} * size")
    )


def _prune_by_bucket_bounds(
    members: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Keep the materialized members that could match another class under per-bucket bounds.

    Near duplicates must overlap by at least the sum of their ``due`` values. Their overlap is at
    most one text's overlap with the pivot plus the other's non-unique shingles outside the pivot.
    Each term depends on a single text, so per-bucket maxima bound every pair in the bucket.
    """
    threshold = config.threshold - FLOAT_TOLERANCE
    margins = members.selectExpr(
        "*",
        f"{literal(threshold / (1 + threshold))} * size AS due",
        "overlap - due AS inside",
        "size - overlap - own - due AS beyond",
    )
    bounds_template = "struct(max(inside) {0} AS inside, max(beyond) {0} AS beyond, min(due) {0} AS due)"
    bucket_bounds = scratch.store(
        margins.groupBy("key").agg(
            *named_columns(
                uses="count(*)",
                anyone=bounds_template.format(""),
                outsider=bounds_template.format("FILTER (WHERE NOT is_main)"),
            )
        )
    )
    return (
        join_large_lookup(margins, bucket_bounds, "key", uses=bucket_bounds)
        .selectExpr("*", "if(is_main, outsider, anyone) AS rival")
        .where("inside + rival.beyond >= 0 AND beyond + rival.inside >= 0")
        .where("shared >= due + rival.due")
        .select("key", "node", "label", "centrality", "size", "shared", "bitmap")
    )


def _get_remaining_candidates(
    members: DataFrame,
    verdicts: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the labelled members that could still merge two classes after pivot comparison."""
    unresolved = scratch.store(_filter_multi_class_buckets(members, scratch))
    profiles = scratch.store(_build_shingle_profiles(unresolved, texts, config))
    overlaps = verdicts.selectExpr("src AS node", "dst AS pivot", "overlap")
    node_stats = _filter_linkable_nodes(profiles, config).join(overlaps, "node")
    linkable = scratch.store(unresolved.join(node_stats, ["node", "pivot"]))
    return _filter_multi_class_buckets(
        scratch.store(_prune_by_bucket_bounds(linkable, config, scratch)), scratch
    )


def _jaccard_bounds_predicate(config: SimilarityConfig) -> str:
    """Build a SQL predicate that nodes ``a`` and ``b`` must pass to reach the Jaccard threshold."""
    threshold = config.threshold - FLOAT_TOLERANCE
    folded_xor = " ^ ".join(
        f"{side}.bitmap[i] ^ coalesce(get({side}.bitmap, i + width), 0)"
        for side in "ab"
    )
    hamming_distance = let(
        "width",
        "least(size(a.bitmap), size(b.bitmap))",
        f"aggregate(sequence(0, width - 1), 0, (bits, i) -> bits + bit_count({folded_xor}))",
    )
    min_overlap = f"{literal(threshold / (1 + threshold))} * (a.size + b.size)"
    max_distance = f"{literal((1 - threshold) / (1 + threshold))} * (a.size + b.size)"
    return f"if(least(a.shared, b.shared) >= {min_overlap}, {hamming_distance} <= {max_distance}, false)"


def _pairs_across_classes(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the cross-class candidate pairs within each bucket that pass the bitmap filter."""
    member_expr = "struct(node, label, size, shared, bitmap, is_main)"
    all_members = candidates.selectExpr("key", f"{member_expr} AS a")
    non_main_members = candidates.where("NOT is_main").selectExpr(
        "key", f"{member_expr} AS b"
    )
    return (
        join_splitting_hot_keys(
            all_members, non_main_members, "key", "inner", spread_by="a.node"
        )
        .where(
            f"if(a.is_main OR a.label < b.label, {_jaccard_bounds_predicate(config)}, false)"
        )
        .selectExpr("least(a.node, b.node) AS src", "greatest(a.node, b.node) AS dst")
        .distinct()
    )


def _compute_class_labels(
    rows: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return ``node`` and ``label`` for every node that has a near duplicate."""
    members = _get_bucket_members(nodes, scratch)
    texts = _get_candidate_texts(members, nodes, rows, scratch)
    labels = create_local_df(rows.sparkSession, [], "node bigint, label bigint")
    prev_bitmap_checks = inf
    while True:
        pivot_pairs = members.selectExpr("node AS src", "pivot AS dst").distinct()
        labels, verdicts = _verify_and_merge_pairs(
            labels, pivot_pairs, texts, config, scratch
        )
        labelled = scratch.store(_with_labels(members, labels))
        candidates, remaining = scratch.store_measuring(
            _get_remaining_candidates(labelled, verdicts, texts, config, scratch),
            members="count(*)",
            meetings="sum(if(is_main, 0D, bucket_size))",
        )
        if not remaining["members"]:
            return labels
        # Another pivot round saves at most the remaining checks, and rarely more than the last did.
        estimated_savings = min(
            remaining["meetings"], prev_bitmap_checks - remaining["meetings"]
        )
        if estimated_savings <= _MEETINGS_PER_COMPARISON * remaining["members"]:
            pairs = _pairs_across_classes(candidates, config)
            return _verify_and_merge_pairs(labels, pairs, texts, config, scratch)[0]
        ranked = candidates.selectExpr(
            "key", "node", "if(is_main, centrality, 0) AS centrality"
        )
        members = _around_pivots(ranked, scratch)
        prev_bitmap_checks = remaining["meetings"]


def _with_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig,
    id_column: str,
    text_column: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    """Add ``class_size`` and ``keeper`` (the canonical row); both are null for singleton classes."""
    text = text_or_empty(text_column)
    rows = pack_columns(
        documents,
        keep,
        id=column(id_column),
        text=F.make_valid_utf8(text),
        digest=F.substring(F.unhex(F.sha2(text, 256)), 1, 16),
    )
    with ScratchSpace(documents.sparkSession, "near_duplicate_search") as scratch:
        nodes = scratch.store(_build_text_nodes(rows, config))
        labels = _compute_class_labels(rows.drop("given"), nodes, config, scratch)
        duplicate_nodes = scratch.store(
            nodes.join(labels, "node", "left")
            .where("label IS NOT NULL OR uses > 1")
            .selectExpr("digest", "uses", "first_id", "coalesce(label, node) AS label")
        )
        canonical_expr = (
            "min(struct(first_id IS NULL AS lacks_id, first_id AS id, digest))"
        )
        class_stats = duplicate_nodes.groupBy("label").agg(
            *named_columns(class_size="sum(uses)", keeper=canonical_expr)
        )
        classes = materialize(
            join_large_lookup(duplicate_nodes, class_stats, "label").drop(
                "label", "first_id"
            ),
            "near_duplicates",
        )
    return join_large_lookup(
        rows.drop("text"), classes, "digest", uses=classes, spread_by="id"
    )


def classify_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return every row with the ``keep`` columns, its ``class_id`` and its ``class_size``.

    ``class_id`` is the smallest id in the class, and is null only if all its ids are. Matching
    ignores case and the amount of whitespace, so null, empty and blank texts form one class. A text
    shorter than a shingle matches only the same word sequence. Texts are never truncated.
    Duplicate rows each count towards the class size. Empty input returns an empty DataFrame.
    """
    return unpack_columns(
        _with_duplicate_classes(documents, config, id_column, text_column, keep),
        class_id="coalesce(keeper.id, id)",
        class_size="coalesce(class_size, 1)",
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each class, unchanged, breaking ties arbitrarily."""
    classified = _with_duplicate_classes(
        documents, config, id_column, text_column, None
    )
    # The evaluated column blocks pushdown of both filters, so the branches reuse one join's shuffle.
    is_canonical = "digest = keeper.digest AND id <=> keeper.id"
    flagged = with_columns_evaluated_once(
        classified, is_keeper=f"nvl2(keeper, {is_canonical}, NULL)"
    )
    canonical_rows = (
        flagged.where("is_keeper").select("given", "digest").dropDuplicates(["digest"])
    )
    singleton_rows = flagged.where("is_keeper IS NULL").select("given", "digest")
    return unpack_columns(singleton_rows.unionByName(canonical_rows))
