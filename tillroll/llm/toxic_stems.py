"""Learn insult stems (word prefixes) from labelled texts.

Spark counts word prefixes and selects those with a higher density in toxic texts as candidates.
Greedy forward selection then adds one stem at a time, scoring it on the toxic texts that earlier
stems do not explain. This skips harmless words even if they occur in many copies of a toxic text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tillroll.llm.corpus import map_blocks
from tillroll.llm.words import TokenizedTexts

# Added to the word count in density denominators to avoid inflated densities for short texts.
LENGTH_SMOOTHING = 100

_STEM_LENGTHS = range(3, 13)
_SHORTLIST = 20_000
_SHORTLIST_SIGHTINGS = 2_000_000
# A stem's weight is its evidence rate divided by the highest candidate rate.
_CANDIDATE_RATES = 2.0 ** np.arange(-1, 4)
_MAX_STEMS = 500
_MIN_GAIN = 6.0


def learn_stems(sample: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Learn stem weights up to 1 from a bounded ``sample`` of ``doc_id``, ``text``, ``toxic``."""
    candidates = _find_candidate_stems(sample)

    def find_occurrences(block: pa.RecordBatch) -> pa.Table:
        densities = pa.concat_tables(_compute_stem_densities(block))
        stem_ids = pc.index_in(densities["stem"], pa.array(candidates, pa.string()))
        return (
            densities.drop_columns("stem").append_column("number", stem_ids).drop_null()
        )

    schema = "doc_id long, toxic boolean, density double, number int"
    occurrences = map_blocks(sample, find_occurrences, schema).toArrow()
    occurrences = occurrences.sort_by(
        [("number", "ascending"), ("doc_id", "ascending")]
    )
    selected = (
        _forward_select_stems(occurrences, len(candidates), n_toxic, n_clean)
        if candidates
        else {}
    )
    return {
        candidates[stem_id]: float(rate / _CANDIDATE_RATES[-1])
        for stem_id, rate in selected.items()
    }


def find_harmless_words(sample: DataFrame, insults: list[str]) -> frozenset[str]:
    """Return the ``insults`` whose document counts satisfy ``clean > 2 * toxic + 1``."""

    def find_occurrences(block: pa.RecordBatch) -> pa.Table:
        words = TokenizedTexts(block["text"], "plain")
        matches = pa.table({"row": words.owners, "word": words.strings()})
        matches = matches.filter(pc.is_in(matches["word"], pa.array(insults)))
        matches = matches.group_by(["row", "word"], use_threads=False).aggregate([])
        return pa.table(
            {"word": matches["word"], "toxic": block["toxic"].take(matches["row"])}
        )

    by_word = map_blocks(
        sample, find_occurrences, "word string, toxic boolean"
    ).groupBy("word")
    word_flags = by_word.agg(
        expr("count_if(NOT toxic) > 2 * count_if(toxic) + 1 AS harmless")
    )
    return frozenset(word for word, _ in word_flags.filter("harmless").collect())


def _compute_stem_densities(block: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield each text's smoothed stem frequencies per 100 words, one table per stem length."""
    words = TokenizedTexts(block["text"], "plain")
    strings = words.strings()
    word_lengths = pc.utf8_length(strings).to_numpy()
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            strings.filter(word_lengths >= length), 0, length
        )
        doc_stems = pa.table(
            {"row": words.owners[word_lengths >= length], "stem": stems}
        )
        doc_stems = doc_stems.group_by(["row", "stem"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        rows = doc_stems["row"].to_numpy()
        density = (
            100
            * doc_stems["count_all"].to_numpy()
            / (words.counts[rows] + LENGTH_SMOOTHING)
        )
        doc_columns = {name: block[name].take(rows) for name in ("doc_id", "toxic")}
        yield pa.table(doc_columns | {"density": density, "stem": doc_stems["stem"]})


def _find_candidate_stems(sample: DataFrame) -> list[str]:
    """Return the top stems that are concentrated in toxic texts and occur in at least two.

    Ties are broken in favour of longer stems.
    """

    def aggregate_stems(block: pa.RecordBatch) -> pa.Table:
        densities = pa.concat_tables(_compute_stem_densities(block))
        densities = densities.append_column(
            "mass", pc.min_element_wise(densities["density"], 1.0)
        )
        sums = densities.group_by(["stem", "toxic"], use_threads=False)
        sums = sums.aggregate([("mass", "sum"), ("mass", "count")])
        return sums.rename_columns({"mass_sum": "mass", "mass_count": "texts"})

    partial_sums = map_blocks(
        sample, aggregate_stems, "stem string, toxic boolean, mass double, texts long"
    )
    stem_stats = partial_sums.groupBy("stem").agg(
        F.sum("texts").alias("texts"),
        expr("sum(if(toxic, texts, 0)) AS toxic_texts"),
        expr("round(sum(if(toxic, mass, -mass)), 6) AS lead"),
    )
    candidates = stem_stats.filter("toxic_texts > 1 AND lead > 0")
    candidates = (
        candidates.orderBy(desc("lead"), -F.length("stem"), "stem")
        .limit(_SHORTLIST)
        .collect()
    )
    within_limit = (
        np.cumsum([row["texts"] for row in candidates]) <= _SHORTLIST_SIGHTINGS
    )
    return [row["stem"] for row in candidates[: within_limit.sum()]]


def _forward_select_stems(
    occurrences: pa.Table, n_stems: int, n_toxic: int, n_clean: int
) -> dict[int, float]:
    """Run forward selection for a noisy-OR model in which P(clean) = exp(-evidence).

    Each step adds the stem and rate with the largest log-likelihood gain, until the gain falls
    below ``_MIN_GAIN`` or ``_MAX_STEMS`` stems are selected.
    """
    stem_ids, density, toxic = (
        occurrences[name].to_numpy() for name in ("number", "density", "toxic")
    )
    _, doc_indices = np.unique(
        occurrences["doc_id"].to_numpy()[toxic], return_inverse=True
    )
    cost = np.bincount(stem_ids[~toxic], density[~toxic], n_stems).astype(float)
    stem_ids, density = stem_ids[toxic], density[toxic]
    evidence, selected = np.zeros(n_toxic), {}
    while len(selected) < _MAX_STEMS:
        background = (np.exp(-evidence).sum() + 1) / (n_toxic + n_clean)
        base_evidence = evidence[doc_indices] + background
        base_log_prob = np.log(-np.expm1(-base_evidence))
        gains = np.stack(
            [
                np.bincount(
                    stem_ids,
                    np.log(-np.expm1(-base_evidence - rate * density)) - base_log_prob,
                    n_stems,
                )
                - rate * cost
                for rate in _CANDIDATE_RATES
            ],
            axis=1,
        )
        best_stem, rate_index = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_stem, rate_index] < _MIN_GAIN:
            break
        selected[best_stem], cost[best_stem] = _CANDIDATE_RATES[rate_index], np.inf
        evidence[doc_indices[stem_ids == best_stem]] += (
            _CANDIDATE_RATES[rate_index] * density[stem_ids == best_stem]
        )
    return selected
