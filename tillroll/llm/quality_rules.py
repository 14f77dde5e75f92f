"""Reject documents whose text statistics are outliers for their language and source.

Each cohort's distribution is estimated by the minimum covariance determinant (MCD; Rousseeuw and
Van Driessen, 1999): the mean and covariance of its most concentrated subset, which are robust to
outliers. Most prose has no symbols or repeats at all, so a fixed minimum variance is added to the
diagonal, as in the regularized estimator of Boudt et al. (2020). Only built-in Spark functions
are used.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    least,
    length,
    lit,
    log,
    log1p,
    min_by,
    percentile_approx,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.corpus import Corpus
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.words import WORD_PATTERN
from tillroll.operators.relational import select_with_pushdown_barrier, skew_join

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_WINDOW = 8

# Feature expressions, each with the standard deviation allowed even if a cohort has zero variance.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "asin(sqrt(n_non_letters / word_chars))": 0.07,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

_NUM_FEATURES = len(FEATURES)
_FEATURE_PAIRS = [(i, j) for i in range(_NUM_FEATURES) for j in range(i, _NUM_FEATURES)]
_BINS_PER_LOG_UNIT = 32
_CONVERGENCE_TOLERANCE = 0.01


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    support_fraction: float = 0.6,
    confidence: float = 0.9999,
    min_cohort_size: int = 50,
    max_steps: int = 20,
) -> DataFrame:
    """Return each document's ``doc_id``, base statistics, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base rules if it has fewer than ``min_words`` words or too many in repeated
    windows. A model is fitted per language and source to the most concentrated ``support_fraction``
    of the remaining documents. A document is kept if its Mahalanobis ``distance`` lies inside the
    ``confidence`` ellipsoid. A source with fewer than ``min_cohort_size`` documents in a language
    falls back to the language-wide model, and a language that small to the corpus-wide model.

    Texts that are null or have no words get zero counts and fail the base rules. Documents that
    fail those rules have a null distance. Long texts are not truncated. A null ``lang`` or
    ``source`` forms its own group, and equal statistics in a cohort give equal results. Empty input
    returns no rows. See :meth:`Corpus.of` for null ids, duplicate ids and extra columns.
    """
    corpus = Corpus.of(docs, col("lang").cast("string"), col("source").cast("string"))
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    fails_base_rules = (col("n_words") < max(min_words, 1)) | too_repetitive
    with ScratchDir(docs.sparkSession, "quality-rules") as scratch:
        stats_df = scratch.store(
            text_statistics(corpus.docs).withColumn("base_failed", fails_base_rules)
        )
        feature_vector = when(~col("base_failed"), array(*map(expr, FEATURES)))
        features_df = stats_df.withColumn("x", feature_vector)
        valid_df = features_df.filter("NOT base_failed")
        cohorts_df = scratch.store(_assign_cohorts(valid_df, min_cohort_size))
        members_df = valid_df.select(
            "x", explode(array(*_cohort_names())).alias("cohort")
        )
        members_df = skew_join(
            members_df, cohorts_df.select("cohort").distinct(), "cohort"
        )
        estimates_df = _fit_min_covariance_determinant(
            scratch.store(members_df), support_fraction, max_steps, scratch
        )

        joined_df = skew_join(
            features_df,
            cohorts_df.join(estimates_df, "cohort"),
            "lang",
            "source",
            how="left",
        )
        distance = sqrt(
            _squared_mahalanobis_distance() / _consistency_factor(support_fraction)
        )
        is_inlier = col("distance") <= math.sqrt(
            chi_squared_quantile(confidence, _NUM_FEATURES)
        )
        result_df = joined_df.withColumn("distance", distance).select(
            *("doc_id", *BASE_STATISTICS, "base_failed"),
            coalesce(is_inlier, lit(False)).alias("kept"),
            "distance",
        )
        return scratch.keep(result_df)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column with word, character, line and repetition counts.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an eight-word window that occurs more than once.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
    lines = F.filter(
        split(coalesce("text", lit("")), "\n"), lambda x: x.rlike(WORD_PATTERN)
    )
    tokenized_df = select_with_pushdown_barrier(
        docs, *passthrough_cols, words.alias("words"), lines.alias("lines")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length("characters"),
        "n_symbols": regexp_count("characters", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("characters", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("characters", lit(r"[^\p{L}\p{M}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenized_df.withColumn("characters", array_join("words", "")).select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(support_fraction: float) -> float:
    """Return the ratio of a Gaussian's covariance to that of its central ``support_fraction``."""
    half_quantile = chi_squared_quantile(support_fraction, _NUM_FEATURES) / 2
    shape = _NUM_FEATURES / 2 + 1
    series = sum(
        half_quantile ** (shape + k) / math.gamma(shape + k + 1) for k in range(100)
    )
    return support_fraction / (series * math.exp(-half_quantile))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        new_word_counts = transform(
            starts, lambda start, i: least(width, start - get(starts, i - 1))
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        count = _let(
            _let(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), count).otherwise(0)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    offsets = range(REPEAT_WINDOW)
    hashes = transform(
        starts, lambda start: xxhash64(*(words[start + k] for k in offsets))
    )
    return when(size(words) > REPEAT_WINDOW, _let(hashes, count_from_hashes)).otherwise(
        0
    )


def _cohort_names() -> list[Column]:
    """Return a document's cohort keys, from the most specific to the whole corpus."""
    return [to_json(array("lang", "source")), to_json(array("lang")), lit("[]")]


def _assign_cohorts(valid_df: DataFrame, min_cohort_size: int) -> DataFrame:
    """Assign each language and source pair to the most specific ``cohort`` that is large enough."""
    source_cohort, lang_cohort, global_cohort = _cohort_names()
    lang_count = F.sum("count").over(Window.partitionBy("lang"))
    cohort = when(col("count") >= min_cohort_size, source_cohort)
    cohort = cohort.when(lang_count >= min_cohort_size, lang_cohort).otherwise(
        global_cohort
    )
    return (
        valid_df.groupBy("lang", "source")
        .count()
        .select("lang", "source", cohort.alias("cohort"))
    )


def _fit_min_covariance_determinant(
    members_df: DataFrame, support_fraction: float, max_steps: int, scratch: ScratchDir
) -> DataFrame:
    """Fit each cohort's ``centre`` and ``precision``, keeping the better of two initializations."""
    x = [col("x")[i] for i in range(_NUM_FEATURES)]
    mean = array(*map(avg, x))
    median = array(*(percentile_approx(v, 0.5, 1000) for v in x))
    min_stddevs = list(FEATURES.values())
    initial_precision = [
        (i == j) / min_stddevs[i] ** 2
        for i in range(_NUM_FEATURES)
        for j in range(_NUM_FEATURES)
    ]
    initial_centres_df = members_df.groupBy("cohort").agg(
        array(mean, median).alias("centres")
    )
    estimates_df = initial_centres_df.select(
        "cohort",
        posexplode("centres").alias("start", "centre"),
        lit(initial_precision).alias("precision"),
        lit(math.inf).alias("log_det"),
    )
    for _ in range(max_steps):
        estimates_df = scratch.store(
            _run_concentration_step(members_df, estimates_df, support_fraction)
        )
        if estimates_df.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    best_fit = min_by(struct("centre", "precision"), struct("log_det", "start")).alias(
        "best"
    )
    return estimates_df.groupBy("cohort").agg(best_fit).select("cohort", "best.*")


def _run_concentration_step(
    members_df: DataFrame, estimates_df: DataFrame, support_fraction: float
) -> DataFrame:
    """Run one concentration step (C-step), refitting each estimate to its nearest cohort members.

    Members are pre-aggregated into narrow distance bins before the shuffle, reducing a cohort of
    any size to a few hundred rows. The bin that crosses ``support_fraction`` gets a fractional
    weight, which also removes the need for tie-breaking.
    """
    fit_keys = ["cohort", "start", "log_det"]
    moment_exprs = {f"m{i}": f"x[{i}]" for i in range(_NUM_FEATURES)}
    moment_exprs |= {f"m{i}{j}": f"x[{i}] * x[{j}]" for i, j in _FEATURE_PAIRS}
    distance_bin = floor(log1p(_squared_mahalanobis_distance()) * _BINS_PER_LOG_UNIT)
    bins = (
        skew_join(members_df, estimates_df, "cohort")
        .withColumn("ring", distance_bin)
        .groupBy(*fit_keys, "ring")
    )
    bins = bins.agg(
        F.count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in moment_exprs.items()),
    )

    fit_window = Window.partitionBy(*fit_keys)
    n = col("n")
    remaining_support = support_fraction * F.sum(n).over(fit_window) - (
        F.sum(n).over(fit_window.orderBy("ring")) - n
    )
    support_df = bins.withColumn("part", least(remaining_support / n, lit(1.0))).filter(
        "part > 0"
    )
    moments_df = support_df.groupBy(*fit_keys).agg(
        *(
            expr(f"sum(part * {name}) / sum(part * n) AS {name}")
            for name in moment_exprs
        )
    )

    covariance = ", ".join(
        f"m{min(i, j)}{max(i, j)} - m{i} * m{j} + {(i == j) * min_stddev**2}D"
        for i, min_stddev in enumerate(FEATURES.values())
        for j in range(_NUM_FEATURES)
    )
    centre = array(*(f"m{i}" for i in range(_NUM_FEATURES))).alias("centre")
    updated_df = select_with_pushdown_barrier(
        moments_df,
        *fit_keys,
        centre,
        _invert_matrix(f"array({covariance})").alias("new"),
    )
    return updated_df.selectExpr(
        "cohort", "start", "centre", "new.*", "log_det - new.log_det AS gain"
    )


def _invert_matrix(matrix: str) -> Column:
    """Return the inverse (``precision``) and ``log_det`` of a row-major positive definite matrix.

    Uses in-place Gauss-Jordan elimination; the determinant is the product of the pivots.
    """

    def eliminate_column(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * (_NUM_FEATURES + 1)]

        def update_entry(value: Column, index: Column) -> Column:
            column = index % _NUM_FEATURES
            in_pivot_row = index - column == k * _NUM_FEATURES
            in_pivot_column = column == k
            pivot_row_value = (
                when(in_pivot_column, 1.0).otherwise(
                    entries[k * _NUM_FEATURES + column]
                )
                / pivot
            )
            reduced_value = (
                when(in_pivot_column, 0.0).otherwise(value)
                - entries[index - column + k] * pivot_row_value
            )
            return when(in_pivot_row, pivot_row_value).otherwise(reduced_value)

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = expr(f"named_struct('precision', {matrix}, 'log_det', 0D)")
    return aggregate(
        sequence(lit(0), lit(_NUM_FEATURES - 1)), initial_state, eliminate_column
    )


def _squared_mahalanobis_distance() -> Column:
    """Return the squared Mahalanobis distance from ``x`` to ``centre`` using ``precision``."""
    deviations = [f"(x[{i}] - centre[{i}])" for i in range(_NUM_FEATURES)]
    terms = [
        expr(
            f"{2 - (i == j)} * precision[{i * _NUM_FEATURES + j}] * {deviations[i]} * {deviations[j]}"
        )
        for i, j in _FEATURE_PAIRS
    ]
    return F.abs(reduce(add, terms))
