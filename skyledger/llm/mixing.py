"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with full copies of all its documents. The remaining word quota
is filled with a fixed-size sample in which longer documents have higher inclusion probabilities:
each document is ranked by its random odds divided by its inclusion odds, and those with the lowest
ratios are selected. Several samples are drawn, and the one closest to the target word count is used.

Sampling uses only document sizes and produces one cutoff per source. This avoids shuffling the
texts, and lets each row compute its copy count from its own random draw.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import literal, named_columns
from skyledger.llm.columns import (
    column,
    pack_columns,
    text_or_empty,
    unpack_columns,
    with_columns_evaluated_once,
    word_count,
)
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.ordered import over, with_running_total
from skyledger.operators.scratch import ScratchSpace, materialize

# Log odds ratios lie well inside this bound, so it is a safe sentinel for guaranteed inclusion.
_ALWAYS_SELECTED_RANKING = -1000
# The density of the log odds is at most 1/4, so no slice gets over 1/256 of a source's documents.
_SLICES_PER_UNIT = 64


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling settings for a source mix.

    ``total_share`` is the output size relative to the total input word count, and ``max_copies``
    caps the copies of each document. Inclusion probabilities scale with size to the power
    ``length_bias``, from 0 (uniform) to 1. ``attempts`` samples are drawn for each source.
    """

    total_share: float = 1.0
    max_copies: int = 2
    length_bias: float = 1.0
    attempts: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total_share < 0 or self.max_copies < 1 or self.attempts < 1:
            raise ValueError(
                "total_share must not be negative, nor max_copies or attempts below 1"
            )
        if not 0 <= self.length_bias <= 1:
            raise ValueError("length_bias must be from 0 to 1")


def _source_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(column(source_column).cast("string").alias("name"))


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select(
        column(source_column).cast("string").alias("source")
    ).distinct()
    partitioned = sources.repartitionByRange(F.asc_nulls_last("source")).selectExpr(
        "source", "spark_partition_id() AS range_no", "true AS same"
    )
    materialized = materialize(partitioned, "sources")
    ranked = with_running_total(
        materialized, ["same"], ["source NULLS LAST"], "range_no", "1", "rank"
    )
    weights_sql = ", ".join(literal(float(weight)) for weight in weight_cycle)
    return ranked.selectExpr(
        "source", f"array({weights_sql})[(rank - 1) % {len(weight_cycle)}] AS weight"
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate words by weight, redistributing the excess until no source exceeds its cap."""
    cap_expr = f"{config.max_copies} * source_size"
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = f"{cap_expr} <= {literal(words_per_weight)} * weight"
        totals = sources.agg(
            *named_columns(
                words="coalesce(sum(source_size), 0)",
                full=f"count_if({is_capped})",
                full_words=f"coalesce(sum({cap_expr}) FILTER (WHERE {is_capped}), 0)",
                open_weight=f"sum(weight) FILTER (WHERE NOT {is_capped})",
            )
        ).first()
        if totals.full == prev_capped_count or not totals.open_weight:
            target_expr = f"least({cap_expr}, {literal(words_per_weight)} * weight)"
            return sources.selectExpr(
                "source", "source_size", f"{target_expr} AS target"
            )
        words_per_weight = (
            config.total_share * totals.words - totals.full_words
        ) / totals.open_weight
        prev_capped_count = totals.full


def _priority_expr(config: MixConfig) -> str:
    return f"if(size > 0, pow(size, {literal(float(config.length_bias))}), 0)"


def _build_sampling_designs(
    histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``whole`` copy count, remaining word ``quota`` and sample size.

    A document's inclusion probability is ``scale`` times its priority, capped at 1. For each size,
    assume all larger documents are selected and solve for the scale at which the expected word
    count meets the quota. The correct scale is the largest of these. Each window partition holds
    one row per distinct size, regardless of the source's document count.
    """
    quotas = targets.selectExpr(
        "*",
        "int(floor(coalesce(try_divide(target, source_size), 0))) AS whole",
        "target - whole * source_size AS quota",
    )
    size_window = over(["source"], ["size"])
    return (
        join_large_lookup(histogram, quotas, "source")
        .selectExpr(
            "*",
            f"source_size - sum(size * documents) {size_window} AS certain_words",
            f"sum({_priority_expr(config)} * size * documents) {size_window} AS words_per_scale",
        )
        .selectExpr(
            "*",
            "coalesce(max(try_divide(quota - certain_words, words_per_scale))"
            " OVER (PARTITION BY source), 0) AS scale",
        )
        .groupBy("source", "source_size", "target", "whole", "quota", "scale")
        .agg(
            *named_columns(
                uses="sum(documents)",
                sample_size=f"round(sum(least(1, scale * {_priority_expr(config)}) * documents))",
            )
        )
    )


def _with_ranking(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``ranking``, the log of random odds over inclusion odds; null if the probability is 0."""
    return rows.selectExpr(
        "*",
        f"(shiftrightunsigned(xxhash64(lot, attempt), 12) + 0.5D) / {2**52} AS draw",
        f"scale * {_priority_expr(config)} AS probability",
        f"CASE WHEN probability >= 1 THEN {_ALWAYS_SELECTED_RANKING} WHEN probability > 0"
        " THEN ln(draw / (1 - draw)) - ln(probability / (1 - probability)) END AS ranking",
    )


def _compute_ranking_cutoffs(
    document_sizes: DataFrame, designs: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the best ``attempt`` and its inclusive ranking ``cutoff`` for each sampled source."""
    sample_keys = ["source", "attempt"]
    draws = join_large_lookup(
        document_sizes,
        designs.where("sample_size > 0"),
        "source",
        "inner",
        uses=designs,
    ).selectExpr("*", f"explode(sequence(1, {config.attempts})) AS attempt")
    rankings = (
        _with_ranking(draws, config)
        .where("ranking IS NOT NULL")
        .groupBy(*sample_keys, "sample_size", "quota", "ranking")
        .agg(*named_columns(tied="count(*)", words="sum(size)"))
    )
    slice_expr = f"floor(ranking * {_SLICES_PER_UNIT})"
    return (
        with_running_total(
            rankings, sample_keys, ["ranking"], slice_expr, "tied", "place"
        )
        .where("place - tied / 2 <= sample_size")
        .groupBy(*sample_keys)
        .agg(*named_columns(miss="abs(sum(words) - max(quota))", cutoff="max(ranking)"))
        .groupBy("source")
        .agg(*named_columns(best="min(struct(miss, attempt, cutoff))"))
        .select("source", "best.attempt", "best.cutoff")
    )


def _build_sampling_plan(
    rows: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Materialize one row per source with the parameters needed to compute copy counts."""
    with ScratchSpace(rows.sparkSession, "mix_planning") as scratch:
        document_sizes = scratch.store(rows.select("source", "size", "lot"))
        histogram = scratch.store(
            document_sizes.groupBy("source", "size").agg(
                *named_columns(documents="count(*)")
            )
        )
        source_sizes = histogram.groupBy("source").agg(
            *named_columns(source_size="sum(size * documents)")
        )
        source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
            *named_columns(weight="double(sum(weight))")
        )
        sources = source_sizes.join(source_weights, "source", "left").selectExpr(
            "source", "source_size", "greatest(weight, 0) AS weight"
        )
        designs = scratch.store(
            _build_sampling_designs(
                histogram,
                _compute_source_targets(scratch.store(sources), config),
                config,
            )
        )
        return materialize(
            designs.join(
                _compute_ranking_cutoffs(document_sizes, designs, config),
                "source",
                "left",
            ),
            "mix",
        )


def _with_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    inputs = pack_columns(
        documents,
        id=column(id_column).cast("string"),
        source=_source_key(source_column),
        words=word_count(text_or_empty(text_column)),
    )
    rows = with_columns_evaluated_once(inputs, size="words").selectExpr(
        "given", "source", "size", f"xxhash64({config.seed}, id, size) AS lot"
    )
    plan = _build_sampling_plan(rows, weights, config)
    rows_with_plan = join_large_lookup(rows, plan, "source", uses=plan, spread_by="lot")
    return _with_ranking(rows_with_plan, config).selectExpr(
        "*", "whole + if(ranking <= cutoff, 1, 0) AS copies"
    )


def allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's ``size`` in words, its source's size and ``target``, and its ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source, and a
    source without a positive weight gets zero copies. If the caps make the total share unreachable,
    each weighted source is filled to its cap. A null or empty text has size 0 and gets only the
    full copies. Random draws depend on the seed, the id (which may be null) and the size, so reruns
    are deterministic and rows with the same source, id and size get the same copy count. Empty
    input returns an empty DataFrame.
    """
    allocated = _with_copy_counts(
        documents, weights, config, id_column, text_column, source_column
    )
    return unpack_columns(allocated, "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each row, unchanged, according to its copy count from ``allocate_copies``."""
    allocated = _with_copy_counts(
        documents, weights, config, id_column, text_column, source_column
    )
    return unpack_columns(
        allocated.selectExpr("given", "explode(array_repeat(true, copies))")
    )
