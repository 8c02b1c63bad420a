"""Quality filtering: length and repetition thresholds, then divergence from a language profile.

Each language profile holds two distributions: one over character classes, and one over the most
frequent words plus an "other" bucket. The first detects all-caps text, excessive symbols and
tables; the second detects keyword lists and mislabelled languages. The metric is the Jensen-Shannon
distance, from 0 to 1. Short texts have noisy histograms, so thresholds allow for sampling noise.

Evaluation is a projection: each text is read once, in its partition, and needs only its profile.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import literal, named_columns
from skyledger.llm.columns import (
    WORD_PATTERN,
    column,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
    with_columns_evaluated_once,
)
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.scratch import materialize

# In order: lowercase and caseless letters with combining marks, the space, sentence punctuation and
# other whitespace, uppercase letters, and digits. Everything else falls into a final symbol class.
CHARACTER_CLASSES = (
    r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "[ ]",
    r"""[\s\p{Z}.,;:'"()’“”«»、。，-]""",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
)
MARKUP_SYMBOL = "[#*$%&|<>]"
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
QUALITY_RESULT_COLUMNS = ("base_failed", "kept", "character_distance", "word_distance")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A text may exceed the distance thresholds by ``noise_allowance`` times the divergence expected
    from sampling noise. A language needs at least ``min_profile_documents`` to get a profile.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.25
    noise_allowance: float = 2.0
    common_words: int = 16
    min_profile_documents: int = 10


def _prepare_inputs(
    documents: DataFrame, text_column: str, language_column: str
) -> DataFrame:
    """Pack the input columns, and add ``text`` and a ``language`` struct for null-safe joins."""
    language = F.struct(column(language_column).cast("string").alias("code"))
    return pack_columns(documents, text=text_or_empty(text_column), language=language)


def _with_words(df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        df, words=f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)"
    )


def _char_class_counts_expr() -> str:
    """Build SQL that counts characters by their first matching class.

    Each class is stripped in turn, so later patterns scan less text. Letters and spaces are
    stripped together, which takes one regex match per sentence rather than one per word.
    """
    letters, _, *other_classes = CHARACTER_CLASSES
    strip_patterns = [f"[ {letters[1:]}", *other_classes]
    remainder_names = [f"left_{i}" for i in range(len(strip_patterns))]
    lengths = [f"length({name})" for name in ("text", *remainder_names)]
    letter_and_space_count, *counts = (
        f"{before} - {after}" for before, after in zip(lengths, [*lengths[1:], "0"])
    )
    space_count = "octet_length(text) - octet_length(replace(text, ' '))"
    expression = let(
        "spaces",
        space_count,
        f"array({letter_and_space_count} - spaces, spaces, {', '.join(counts)})",
    )
    for name, input_name, pattern in reversed(
        list(zip(remainder_names, ["text", *remainder_names], strip_patterns))
    ):
        stripped_text = f"regexp_replace({input_name}, {literal(pattern + '+')}, '')"
        expression = let(name, stripped_text, expression)
    return expression


def _common_word_counts_expr() -> str:
    """Build SQL that counts common words by byte search, padding every word with its own spaces."""
    removed_bytes = (
        "octet_length(spaced) - octet_length(replace(spaced, ' ' || word || ' '))"
    )
    counts = f"transform(common_words, word -> ({removed_bytes}) div (octet_length(word) + 2))"
    return let("spaced", "' ' || concat_ws('  ', words) || ' '", counts)


def _normalize_counts(counts: str) -> str:
    total = "greatest(aggregate(counts, 0L, (total, n) -> total + n), 1)"
    return let(
        "counts", counts, let("whole", total, "transform(counts, n -> n / whole)")
    )


def _append_remainder(counts: str, total: str) -> str:
    remainder = f"aggregate(listed, bigint({total}), (rest, n) -> rest - n)"
    return let(
        "listed",
        f"CAST({counts} AS array<bigint>)",
        f"array_append(listed, {remainder})",
    )


def _jensen_shannon_distance(observed: str, expected: str) -> str:
    """Build SQL for the Jensen-Shannon distance between two distributions."""
    term = "if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)"
    terms = f"zip_with({observed}, {expected}, (p, q) -> {term})"
    return f"sqrt(abs(aggregate({terms}, 0D, (total, term) -> total + term) / 2))"


def _with_trigram_windows(df: DataFrame) -> DataFrame:
    """Add word trigrams as ``windows``, sorted so that duplicates are adjacent.

    This is a separate step because Spark skips code generation for expressions inside a lambda.
    """
    trigram_count = "greatest(size(words) - 2, 0)"
    word_slices = ", ".join(
        f"slice(words, {start}, {trigram_count})" for start in (1, 2, 3)
    )
    trigrams = f"arrays_zip({word_slices}, slice(sequence(0, {trigram_count}), 1, {trigram_count}))"
    return with_columns_evaluated_once(df, windows=f"sort_array({trigrams})")


def _repeated_word_count_expr() -> str:
    """Build SQL that counts words in repeated ``windows`` (three words and a start index each)."""
    is_repeated = " OR ".join(
        " AND ".join(
            f"w.`{field}` = get(windows, i {sign} 1).`{field}`" for field in (2, 1, 0)
        )
        for sign in "-+"
    )
    start_indexes = f"filter(windows, (w, i) -> {is_repeated}).`3`"
    return f"size(array_distinct(flatten(transform({start_indexes}, i -> array(i, i + 1, i + 2)))))"


def _with_base_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    non_blank_lines = (
        rf"filter(split(text, '\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    )
    metric_exprs = (
        "size(words)",
        "length(concat_ws('', words))",
        f"regexp_count(text, {literal(MARKUP_SYMBOL)})",
        let("worded", non_blank_lines, "size(worded) - size(array_distinct(worded))"),
        _repeated_word_count_expr(),
    )
    metrics_df = with_columns_evaluated_once(
        _with_trigram_windows(df),
        **{
            name: f"bigint({expr})"
            for name, expr in zip(BASE_METRIC_COLUMNS, metric_exprs)
        },
    )
    return metrics_df.selectExpr(
        "*",
        f"n_words < {rules.min_words}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )


def fit_language_profiles(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Fit and materialize one profile per language from documents that meet the minimum word count.

    Each character class uses its median frequency across documents, which is robust to a minority
    of low-quality ones. Frequencies are quantized first to bound the median's aggregation state.
    Ties in word frequency are broken lexicographically.
    """
    min_words_pattern = literal(rf"\A\s*+(?:\S++\s*+){{{max(rules.min_words, 1)}}}+")
    eligible_df = _prepare_inputs(documents, text_column, language_column).where(
        f"text RLIKE {min_words_pattern}"
    )
    class_indexes = range(len(CHARACTER_CLASSES) + 1)
    medians = ", ".join(
        f"bigint(median(int(shares[{i}] * 10000)))" for i in class_indexes
    )
    char_stats_df = (
        with_columns_evaluated_once(
            eligible_df, shares=_normalize_counts(_char_class_counts_expr())
        )
        .groupBy("language")
        .agg(*named_columns(documents="count(*)", medians=f"array({medians})"))
        .where(f"documents >= {rules.min_profile_documents}")
    )
    # The empty string is a sentinel that holds the total word count, so it ranks first.
    top_words_df = (
        _with_words(eligible_df)
        .selectExpr(
            "language.code",
            "size(words) AS size",
            "explode(words || array('')) AS word",
        )
        .groupBy("code", "word")
        .agg(*named_columns(uses="sum(if(word = '', size, 1))"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY code ORDER BY uses DESC, word) AS rank",
        )
        .where(f"rank <= {rules.common_words + 1}")
        .groupBy("code")
        .agg(
            *named_columns(common="sort_array(collect_list(struct(rank, word, uses)))")
        )
        .selectExpr(
            "struct(code) AS language",
            "common[0].uses AS words",
            "slice(common, 2, size(common)) AS common",
        )
    )
    profiles = char_stats_df.join(top_words_df, "language").selectExpr(
        "language",
        "documents AS uses",
        f"{_normalize_counts('medians')} AS class_shares",
        "common.word AS common_words",
        f"{_normalize_counts(_append_remainder('common.uses', 'words'))} AS word_shares",
    )
    return materialize(profiles, "language_profiles")


def _exceeds_distance_limit(
    distance: str,
    limit: float,
    distribution: str,
    sample_size: str,
    rules: QualityRules,
) -> str:
    """Build a SQL predicate for a distance above the limit, allowing for sampling noise.

    A sample of size n over k bins diverges from its source by about (k - 1) / (8 n ln 2).
    """
    noise = f"(size({distribution}) - 1) / ({literal(8 * log(2))} * greatest({sample_size}, 1))"
    return f"pow({distance}, 2) > {literal(limit**2)} + {literal(rules.noise_allowance)} * {noise}"


def _with_quality_results(
    documents: DataFrame,
    rules: QualityRules,
    profiles: DataFrame | None,
    text_column: str,
    language_column: str,
) -> DataFrame:
    if profiles is None:
        profiles = fit_language_profiles(
            documents, rules, text_column=text_column, language_column=language_column
        )
    df = _prepare_inputs(documents, text_column, language_column)
    df = join_large_lookup(df, profiles, "language", uses=profiles, spread_by="text")
    word_distribution = _normalize_counts(
        _append_remainder(_common_word_counts_expr(), "n_words")
    )
    char_distribution = _normalize_counts(_char_class_counts_expr())
    distances_df = with_columns_evaluated_once(
        _with_base_metrics(_with_words(df), rules),
        character_distance=f"if(base_failed, NULL, {_jensen_shannon_distance(char_distribution, 'class_shares')})",
        word_distance=f"if(base_failed, NULL, {_jensen_shannon_distance(word_distribution, 'word_shares')})",
    )
    is_char_outlier = _exceeds_distance_limit(
        "character_distance",
        rules.max_character_distance,
        "class_shares",
        "word_chars",
        rules,
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, "word_shares", "n_words", rules
    )
    return distances_df.selectExpr(
        "*",
        f"(base_failed OR {is_char_outlier} OR {is_word_outlier}) IS NOT TRUE AS kept",
    )


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: DataFrame | None = None,
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add the base metrics, ``base_failed``, ``kept`` and both distances to every row.

    The metrics count words (``n_words``), code points in words (``word_chars``), markup characters
    (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``), and words in
    repeated trigrams (``n_repeat_words``), all over the full text.

    If ``profiles`` is omitted, profiles are fitted on the input documents. Null text has no words
    and therefore fails. A null language is treated as a separate language. Distances are null when
    the base rules fail or the language has no profile, in which case only the base rules apply.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    results_df = _with_quality_results(
        documents, rules, profiles, text_column, language_column
    )
    return unpack_columns(results_df, *BASE_METRIC_COLUMNS, *QUALITY_RESULT_COLUMNS)


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: DataFrame | None = None,
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    results_df = _with_quality_results(
        documents, rules, profiles, text_column, language_column
    )
    return unpack_columns(results_df.where("kept"))
