"""Detect each file's license from its own notice or from the nearest ancestor license file.

A candidate notice is a line, a paragraph or several paragraphs, anywhere in the text, made up mostly
of license vocabulary. Candidates are matched to templates by TF-IDF cosine similarity. IDF is
computed over the licenses alone, so a file's match does not depend on the other files scanned.
"""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from tillroll.llm.arrays import (
    distinct,
    expand_segments,
    find_sorted_indices,
    lengths_to_offsets,
    find_runs,
)
from tillroll.llm.corpus import map_blocks
from tillroll.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.tfidf import SparseRows, smoothed_idf
from tillroll.llm.words import TokenizedTexts
from tillroll.operators.relational import skew_join

LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][\w.-]*?)??(\.(txt|md|rst|lesser))?$"
)
UNRECOGNISED = "NOASSERTION"

# Names and years filled into a notice lower its similarity by up to this much.
_FILLED_IN = 0.08
_MATCH_COLUMNS = ("license", "similarity", "other_licenses")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity``, ``other_licenses``, ``origin``
    and ``license_path`` for each file.

    ``files`` has ``doc_id``, ``text`` and a ``path`` that starts with the repository name.
    ``templates`` are (license, text) pairs. ``origin`` is ``own`` for a notice in the file itself,
    ``inherited`` for a license file in the same folder or the nearest ancestor, or ``none``.
    A license file that matches no template gets ``NOASSERTION`` and still overrides its ancestors.
    If a folder has several license files, the most similar is used, with ties broken by path.

    Files state their own license before those of bundled code. Among the notices that score close
    to the best match, the first therefore becomes ``license`` and the rest ``other_licenses``.
    A bare "all rights reserved" notice is ignored if the file also grants a license.

    Each input row produces one output row, even with a null or duplicate id. Null or empty texts
    have no notice, long texts are not truncated, and null paths inherit nothing. Empty path
    segments and extra columns are ignored. Empty input returns no rows.
    """
    matcher = _LicenseMatcher(templates, min_similarity)

    def match_block(block: pa.RecordBatch) -> pa.Table:
        return pa.table(
            {name: block[name] for name in ("doc_id", "path")} | matcher(block["text"])
        )

    input_df = files.selectExpr(
        "bigint(doc_id) doc_id", "string(path) path", "string(text) text"
    )
    schema = "doc_id long, path string, license string, similarity double"
    schema += ", other_licenses array<string>"
    path_parts = array_remove(split("path", "/"), "")
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    scanned_df = map_blocks(input_df, match_block, schema).withColumns(
        {
            "folder": F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))),
            "governs": is_license_file,
            "license": coalesce("license", when(is_license_file, UNRECOGNISED)),
        }
    )
    with ScratchDir(files.sparkSession, "licenses") as scratch:
        scanned_df = scratch.store(scanned_df)
        joined_df = skew_join(
            scanned_df, _find_nearest_license_files(scanned_df), "folder", how="left"
        )
        has_own_license = col("license").isNotNull()
        resolved_match = when(
            has_own_license, struct(*_MATCH_COLUMNS, "path")
        ).otherwise(col("above"))
        origin = when(has_own_license, "own").when(
            col("above").isNotNull(), "inherited"
        )
        result_df = joined_df.select(
            *("doc_id", "path"),
            *(resolved_match[name].alias(name) for name in _MATCH_COLUMNS),
            origin.otherwise("none").alias("origin"),
            resolved_match["path"].alias("license_path"),
        )
        return scratch.keep(result_df)


def _find_nearest_license_files(scanned_df: DataFrame) -> DataFrame:
    """Return the nearest license file as ``above``, resolved once per folder rather than per file."""
    sort_key = struct(-coalesce("similarity", lit(0.0)), "path", "license")
    best_match = min_by(struct(*_MATCH_COLUMNS, "path"), sort_key).alias("above")
    licenses_df = (
        scanned_df.filter("governs")
        .groupBy(col("folder").alias("ancestor"))
        .agg(best_match)
    )
    folders_df = scanned_df.filter("folder IS NOT NULL").select("folder").distinct()
    depths_df = folders_df.withColumn(
        "depth", explode(sequence(lit(0), size("folder")))
    )
    ancestors_df = depths_df.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    nearest_match = max_by("above", "depth").alias("above")
    return (
        skew_join(ancestors_df, licenses_df, "ancestor")
        .groupBy("folder")
        .agg(nearest_match)
    )


class _LicenseMatcher:
    """Callable that matches texts against the TF-IDF vectors of license templates."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self.min_similarity = min_similarity
        self.licenses = np.array([name for name, _ in templates])
        words = TokenizedTexts(pa.array([text for _, text in templates]), "plain")
        self.terms = distinct(words.hashes)
        term_ids = find_sorted_indices(self.terms, words.hashes)
        counts = SparseRows.of_counts(term_ids, words.offsets[:-1], words.counts)

        license_names, license_ids = np.unique(self.licenses, return_inverse=True)
        has_term = np.zeros((len(license_names), len(self.terms)), bool)
        has_term[license_ids[counts.rows], counts.columns] = True
        self.idf = smoothed_idf(has_term.sum(axis=0), len(license_names))
        self.foreign_idf = smoothed_idf(np.zeros(1), len(license_names))
        vectors = counts.tfidf(self.idf)
        self.vectors = np.zeros((len(self.terms), len(templates)), np.float32)
        self.vectors[vectors.columns, vectors.rows] = vectors.values

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = TokenizedTexts(texts, "plain")
        term_ids = find_sorted_indices(self.terms, words.hashes)
        starts, lengths = _find_candidate_notices(words, term_ids >= 0)
        scores = self._cosines(words.hashes, term_ids, starts, lengths)
        licenses, similarity = self.licenses[scores.argmax(axis=1)], scores.max(axis=1)
        similarity = similarity.astype(float).round(4)

        is_rights_reserved = licenses == ALL_RIGHTS_RESERVED
        ranked_indices = np.lexsort((-similarity, is_rights_reserved))
        ranked_indices = ranked_indices[
            similarity[ranked_indices] >= self.min_similarity
        ]
        primary_indices = [None] * len(texts)
        other_licenses = [None] * len(texts)
        text_indices = words.owners[starts]
        for row, group in groupby(
            _select_non_overlapping(ranked_indices, starts, lengths), text_indices.item
        ):
            notices = list(group)
            notices = [i for i in notices if not is_rights_reserved[i]] or notices
            threshold = similarity[notices].max() - _FILLED_IN
            primary_indices[row], *other_indices = (
                i for i in notices if similarity[i] >= threshold
            )
            other_licenses[row] = sorted(
                set(licenses[other_indices].tolist()) - {licenses[primary_indices[row]]}
            )
        primary_indices = pa.array(primary_indices, pa.int64())
        return {
            "license": pa.array(licenses, texts.type).take(primary_indices),
            "similarity": pa.array(similarity).take(primary_indices),
            "other_licenses": pa.array(other_licenses, pa.list_(texts.type)),
        }

    def _cosines(
        self,
        hashes: np.ndarray,
        term_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute the cosine similarity between each notice and each template.

        Out-of-vocabulary (OOV) words contribute only to the norm of the notice's vector.
        """
        notice_ids, offsets = expand_segments(lengths)
        hashes = hashes[starts[notice_ids] + offsets]
        term_ids = term_ids[starts[notice_ids] + offsets]
        oov_hashes, oov_ids = np.unique(hashes[term_ids < 0], return_inverse=True)
        term_ids[term_ids < 0] = len(self.terms) + oov_ids
        idf = np.append(self.idf, self.foreign_idf.repeat(len(oov_hashes)))
        vocab_indices = np.append(
            np.arange(len(self.terms)), np.full(len(oov_hashes), -1)
        )
        counts = SparseRows.of_counts(
            term_ids, lengths_to_offsets(lengths)[:-1], lengths
        )
        return counts.tfidf(idf).renumbered(vocab_indices) @ self.vectors


def _select_non_overlapping(
    ranked_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[int]:
    """Greedily select non-overlapping notices by rank and return their indices in text order."""
    is_covered = np.zeros((starts + lengths).max(initial=0), bool)
    selected = []
    for notice in ranked_indices.tolist():
        span_mask = is_covered[starts[notice] : starts[notice] + lengths[notice]]
        if not span_mask.any():
            span_mask[:] = True
            selected.append(notice)
    return sorted(selected)


def _find_candidate_notices(
    words: TokenizedTexts, in_vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word offsets and lengths of mostly in-vocabulary lines, paragraphs and passages."""
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_bounds = np.append(0, np.searchsorted(words.starts, newline_offsets))
    line_lengths = np.diff(line_bounds)
    is_mostly_oov = (
        2 * np.diff(lengths_to_offsets(in_vocab)[line_bounds]) < line_lengths
    )
    line_ids = np.flatnonzero(~is_mostly_oov & (line_lengths > 0))
    text_indices = words.owners[line_bounds[line_ids]]
    paragraph_ids = np.cumsum(is_mostly_oov | (line_lengths == 0))[line_ids]
    passage_ids = np.cumsum(is_mostly_oov)[line_ids]
    spans = []
    for group_ids in (line_ids, paragraph_ids, passage_ids):
        run_offsets, run_lengths = find_runs(text_indices, group_ids)
        spans.append(
            line_bounds[line_ids[run_offsets]] << 32
            | line_bounds[line_ids[run_offsets + run_lengths - 1] + 1]
        )
    starts, ends = np.divmod(distinct(np.concatenate(spans)), 1 << 32)
    is_multiword = ends - starts > 1
    return starts[is_multiword], (ends - starts)[is_multiword]
