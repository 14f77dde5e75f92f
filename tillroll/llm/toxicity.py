"""Score texts for toxicity by matching their clauses against ``toxicity_grammar``.

The grammar works without training. Labelled documents can adapt it to a corpus by providing insult
stems missing from the lexicon, lexicon entries that are harmless in the corpus's languages, and a
calibration curve that maps clause scores to a probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, xxhash64

from tillroll.llm.arrays import find_runs
from tillroll.llm.corpus import Corpus, map_blocks
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.toxic_stems import LENGTH_SMOOTHING, find_harmless_words, learn_stems
from tillroll.llm.toxicity_grammar import (
    CLAUSE_ENDS,
    GRAMMAR,
    PUNCTUATION,
    TRIGGERS,
    LEXICON,
    Symbol,
    compose,
)
from tillroll.llm.words import TokenizedTexts

_CALIBRATION_TERMS = ("1D", "ln(density + 0.05)", "greatest(peak - 1, 0)")
_REGULARISATION_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted insult ``stems``, ``harmless`` lexicon entries to ignore, and a calibration curve.

    ``curve`` holds the logistic regression coefficients for the intercept, the log of the clause
    score per 100 words, and the peak clause score in excess of a single isolated insult.
    """

    stems: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    curve: tuple[float, ...] = (-1.5, 3.0, 3.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each document for toxicity using only its text.

    Returns ``doc_id``, a ``score`` from 0 to 1, the number of matching clauses (``n_clauses``) and
    the lower-cased ``worst_clause``, with ties going to the earliest clause. Null or empty texts
    match nothing and get the lowest score, long texts are not truncated, and empty input produces
    no rows. See :meth:`Corpus.of` for the handling of null ids, duplicate ids and extra columns.
    """
    terms = zip(model.curve, _CALIBRATION_TERMS, strict=True)
    log_odds = sum(coefficient * expr(term) for coefficient, term in terms)
    score = (1 / (1 + exp(-log_odds))).alias("score")
    clause_stats = _match_clauses(Corpus.of(docs).docs, model)
    return clause_stats.select("doc_id", score, "n_clauses", "worst_clause")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit a model on a deterministic sample of at most ``max_labelled`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labels other than 0 and 1, and labels for
    unknown documents, are ignored. A document with conflicting labels is treated as toxic. Returns
    the default model unless both classes are present.
    """
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) == 1).alias("toxic")
    )
    with ScratchDir(docs.sparkSession, "toxicity") as scratch:
        sampled_labels = scratch.store(
            valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
        )
        sample = scratch.store(
            Corpus.of(docs).docs.join(broadcast(sampled_labels), "doc_id")
        )
        class_counts = dict(sample.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel()
        stems = learn_stems(
            sample, n_toxic=class_counts[True], n_clean=class_counts[False]
        )
        model = ToxicityModel(
            stems, find_harmless_words(sample, LEXICON[Symbol.INSULT].split())
        )
        clause_stats = _match_clauses(sample, model).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = np.array(
            sorted(
                clause_stats.selectExpr(*_CALIBRATION_TERMS, "double(toxic)").collect()
            )
        )
    return replace(
        model,
        curve=_fit_calibration_curve(examples[:, :-1], examples[:, -1], model.curve),
    )


def _fit_calibration_curve(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps.

    L2 regularisation keeps the coefficients close to ``prior`` when there are few labels.
    """
    coefficients = np.array(prior)
    for _ in range(200):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (labels - predicted) + _REGULARISATION_STRENGTH * (
            prior - coefficients
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _REGULARISATION_STRENGTH * np.eye(len(coefficients)), gradient
        )
        coefficients += step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())


def _match_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    matcher = _ClauseMatcher(model)
    schema = (
        "doc_id long, n_clauses long, density double, peak double, worst_clause string"
    )
    return map_blocks(docs.select("doc_id", "text"), matcher.summarise, schema)


class _ClauseMatcher:
    """Matches toxic clauses using lookup tables built from the lexicon and composed grammar."""

    def __init__(self, model: ToxicityModel):
        word_classes = {
            word: int(symbol)
            for symbol, words in LEXICON.items()
            for word in words.split()
        }
        word_classes |= dict.fromkeys(model.harmless, int(Symbol.WORD))
        self.words = list(word_classes)
        self.classes = np.array([*word_classes.values(), Symbol.WORD])
        self.marks = {
            mark.encode(): int(symbol)
            for symbol in PUNCTUATION
            for mark in PUNCTUATION[symbol]
        }
        self.stems = dict(model.stems)
        self.other = int(Symbol.WORD)
        self.insult = int(Symbol.INSULT)
        self.can_match = np.isin(list(Symbol), TRIGGERS)
        self.ends_clause = np.isin(list(Symbol), CLAUSE_ENDS)
        next_states, self.weights = compose(*GRAMMAR)
        self.next_states = next_states.tolist()

    def summarise(self, block: pa.RecordBatch) -> pa.Table:
        words = TokenizedTexts(block["text"], "plain")
        starts, ends, scores = self._hostile_clauses(words)
        doc_indices = np.searchsorted(words.text_starts, starts, side="right") - 1
        order = np.lexsort((-scores, doc_indices))
        peak_scores = np.zeros(len(block))
        worst_clauses = [None] * len(block)
        for clause in order[find_runs(doc_indices[order])[0]]:
            peak_scores[doc_indices[clause]] = scores[clause]
            worst_clauses[doc_indices[clause]] = (
                words.data[starts[clause] : ends[clause]].decode().strip()
            )
        total_scores = np.bincount(doc_indices, scores, len(block))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_clauses": np.bincount(doc_indices, minlength=len(block)),
                "density": 100 * total_scores / (words.counts + LENGTH_SMOOTHING),
                "peak": peak_scores,
                "worst_clause": pa.array(worst_clauses, block["text"].type),
            }
        )

    def _hostile_clauses(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end byte offsets and the score of each clause scoring above 0."""
        positions, symbols, strengths = self._symbols(words)
        transitions = self.next_states
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        weights = self.weights[np.fromiter(states, int)[:-1], symbols] * strengths
        # Every text ends with a newline, which closes its last clause and resets the grammar state.
        clause_ends = np.flatnonzero(self.ends_clause[symbols])
        clause_starts = np.append(0, clause_ends + 1)[:-1]
        scores = np.add.reduceat(weights, clause_starts)
        return (
            positions[clause_starts[scores > 0]],
            positions[clause_ends[scores > 0]],
            scores[scores > 0],
        )

    def _symbols(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte offset, class and strength of each word and punctuation mark.

        Texts without a trigger word cannot match and are skipped.
        """
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        classes, strengths = (
            values[word_ids] for values in self._look_up(encoded.dictionary)
        )
        has_trigger = np.zeros(len(words.counts), bool)
        has_trigger[words.owners[self.can_match[classes]]] = True

        word_mask = has_trigger[words.owners]
        symbol_groups = [
            (words.starts[word_mask], classes[word_mask], strengths[word_mask])
        ]
        data = np.frombuffer(words.data, np.uint8)
        candidate_positions = np.flatnonzero(
            np.repeat(has_trigger, np.diff(words.text_starts))
        )
        leading_bytes = data[candidate_positions]
        for mark, symbol in self.marks.items():
            matches = candidate_positions[leading_bytes == mark[0]]
            for offset in range(1, len(mark)):
                matches = matches[data[matches + offset] == mark[offset]]
            symbol_groups.append(
                (matches, np.full(len(matches), symbol), np.ones(len(matches)))
            )
        positions, symbols, strengths = map(
            np.concatenate, zip(*symbol_groups, strict=True)
        )
        order = np.argsort(positions, kind="stable")
        return positions[order], symbols[order], strengths[order]

    def _look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and strength from the lexicon, or else its strongest stem."""
        lexicon_indices = (
            pc.index_in(vocabulary, pa.array(self.words)).fill_null(-1).to_numpy()
        )
        classes = self.classes[lexicon_indices]
        stem_strengths = np.zeros(len(vocabulary))
        for length in set(map(len, self.stems)):
            stems = [stem for stem in self.stems if len(stem) == length]
            stem_indices = pc.index_in(
                pc.utf8_slice_codeunits(vocabulary, 0, length), pa.array(stems)
            )
            weights = np.array([*map(self.stems.get, stems), 0.0])
            stem_strengths = np.maximum(
                stem_strengths, weights[stem_indices.fill_null(-1).to_numpy()]
            )
        is_stem_match = (classes == self.other) & (stem_strengths > 0)
        return np.where(is_stem_match, self.insult, classes), np.where(
            is_stem_match, stem_strengths, 1.0
        )
