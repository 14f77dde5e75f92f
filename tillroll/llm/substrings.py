"""Deduplicate passages across documents by compacting a de Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, so a
document is a walk through the graph.

1. Group edges by hash. An edge that also occurs in an earlier document is *repeated*, and is
   annotated with its source location: that document and the position within it.
2. Join each node's incoming and outgoing repeated edges to find where a walk diverges from its
   source's walk. The nonbranching path between two such nodes is compacted into a single span.
3. Compare each span's words with those at the source location, so that edge hash collisions cannot
   cause text to be removed, then remove the verified spans.
"""

from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lead,
    lit,
    sort_array,
    struct,
)

from tillroll.llm import parcels
from tillroll.llm.arrays import (
    expand_segments,
    find_sorted_indices,
    argsort_hashes,
    mix64,
    run_starts,
    find_runs,
    assign_shards,
)
from tillroll.llm.corpus import Corpus, map_blocks
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.words import TokenizedTexts
from tillroll.operators.relational import skew_join

_SPAN_FIELDS = ("start", "words", "source_id", "source_start")
_SPANS_PER_BATCH = 10_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns one row per document with ``doc_id``, the remaining ``text``, the original ``n_words``,
    ``n_removed``, the columns named in ``carry``, and ``spans``. Each span locates a repeated
    passage's first occurrence in this document (``start``, ``words``) and in an earlier document
    (``source_id``, ``source_start``).

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and passages repeated only within one document are kept. Whitespace between
    retained words is preserved. Null texts and texts shorter than a window are returned unchanged,
    long texts are not truncated, and empty input produces no rows. See :meth:`Corpus.of` for the
    handling of null ids, duplicate ids and extra columns.
    """
    corpus = Corpus.of(docs, struct(lit(0).alias("_"), *carry).alias("carried"))
    texts = corpus.docs.select("doc_id", "text")
    with ScratchDir(docs.sparkSession, "substrings") as scratch:
        edges = scratch.store(
            _repeated_edges(texts, window, corpus.pieces(blocks_each=2))
        )
        paths = scratch.store(_find_nonbranching_paths(edges, window))
        candidates = scratch.keep(_with_source_digests(paths, texts))
    deduplicated = _remove_verified_spans(
        corpus.docs.join(candidates, "doc_id", "left"), window
    )
    return deduplicated.select(
        *deduplicated.columns[:-1],
        *(col("carried")[name].alias(name) for name in carry),
    )


def _repeated_edges(texts: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Return each repeated edge's first occurrence per document, with its source location."""

    def emit_edges(block: pa.RecordBatch) -> pa.Table:
        words = TokenizedTexts(block["text"])
        row, position = expand_segments(np.maximum(words.counts - window + 1, 0))
        edge = words.windows(window)[words.offsets[row] + position]
        order = argsort_hashes(edge)
        order = order[run_starts(edge[order], row[order])]
        edge = edge[order]
        doc = block["doc_id"].to_numpy()[row[order]]
        position = position[order]

        # Only an edge's first occurrence in the block goes to the edge's shard. The others are
        # grouped with it under a salted key, which spreads hot edges across shards to avoid skew.
        starts, counts = find_runs(edge)
        shared = np.flatnonzero(np.repeat(counts > 1, counts))
        salted_keys = mix64(
            edge[shared] + mix64(np.repeat(doc[starts], counts)[shared])
        )
        keys = np.concatenate([edge[starts], salted_keys])
        indices = np.concatenate([starts, shared])
        return parcels.pack_messages(
            assign_shards(keys, n_shards),
            edge=keys,
            doc=doc[indices],
            at=position[indices],
        )

    def find_sources(messages: pa.Table) -> pa.Table:
        edge = parcels.unpack_field(messages, "edge", np.uint64)
        doc = parcels.unpack_field(messages, "doc")
        position = parcels.unpack_field(messages, "at")
        order = argsort_hashes(mix64(edge))
        _, counts = find_runs(edge[order])
        order = order[np.repeat(counts > 1, counts)]
        order = order[np.lexsort((doc[order], edge[order]))]
        starts, counts = find_runs(edge[order])
        source = np.repeat(order[starts], counts)
        duplicate = order[order != source]
        source = source[order != source]
        columns = [
            doc[duplicate],
            position[duplicate],
            doc[source],
            position[source] - position[duplicate],
        ]
        return pa.table(columns, ["doc_id", "node", "source_id", "shift"])

    # Sort so that blocks are deterministic across task retries and ids ascend within each block.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    edge_messages = map_blocks(
        sorted_texts, emit_edges, parcels.schema("edge", "doc", "at")
    )
    schema = "doc_id long, node long, source_id long, shift long"
    return edge_messages.groupBy("address").applyInArrow(find_sources, schema)


def _find_nonbranching_paths(edges: DataFrame, window: int) -> DataFrame:
    """Merge a document's consecutive edges with the same source and shift into maximal paths."""
    walk_keys = ["doc_id", "source_id", "shift"]
    outgoing = edges.withColumn("leaves", lit(True))
    incoming = edges.withColumns({"node": col("node") + 1, "arrives": lit(True)})
    nodes = outgoing.join(incoming, [*walk_keys, "node"], "full")
    endpoints = nodes.filter("leaves IS NULL OR arrives IS NULL")
    path_end = lead("node").over(Window.partitionBy(*walk_keys).orderBy("node"))
    return (
        endpoints.withColumn("words", path_end - col("node") + window - 1)
        .filter("leaves")
        .selectExpr(
            "doc_id",
            "node AS start",
            "words",
            "source_id",
            "node + shift AS source_start",
        )
    )


def _with_source_digests(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each document's candidate spans into ``claims``, with their source text digests."""
    source_keys = ["source_id", "source_start", "words"]
    row_number = F.row_number().over(
        Window.partitionBy("source_id").orderBy("source_start", "words")
    )
    source_spans = paths.select(*source_keys).distinct()
    source_spans = source_spans.withColumn(
        "reading", floor(row_number / _SPANS_PER_BATCH)
    )
    source_spans = source_spans.groupBy(
        col("source_id").alias("doc_id"), "reading"
    ).agg(collect_list(struct(*source_keys)).alias("spans"))

    def hash_source_spans(block: pa.RecordBatch) -> pa.Table:
        words = TokenizedTexts(block["text"])
        spans = pa.Table.from_struct_array(block["spans"].flatten())
        rows, _ = expand_segments(block["spans"].value_lengths().to_numpy())
        starts = words.offsets[rows] + spans["source_start"].to_numpy()
        word_ranges = zip(starts, spans["words"].to_numpy(), strict=True)
        digests = [_hash_passage(words, first, count) for first, count in word_ranges]
        return spans.append_column("digest", [digests])

    schema = "source_id long, source_start long, words long, digest binary"
    digests = map_blocks(source_spans.join(texts, "doc_id"), hash_source_spans, schema)
    candidates = sort_array(collect_list(struct(*_SPAN_FIELDS, "digest"))).alias(
        "claims"
    )
    return skew_join(paths, digests, *source_keys).groupBy("doc_id").agg(candidates)


def _remove_verified_spans(docs: DataFrame, window: int) -> DataFrame:
    def remove_spans(block: pa.RecordBatch) -> pa.Table:
        words = TokenizedTexts(block["text"])
        edges = words.windows(window)
        texts, spans = block["text"].to_pylist(), []
        n_removed = np.zeros(len(block), np.int64)
        for row, candidates in enumerate(block["claims"].to_pylist()):
            start, end = words.offsets[row : row + 2]
            verified = [
                span
                for span in candidates or ()
                if span["digest"]
                == _hash_passage(words, start + span["start"], span["words"])
            ]
            spans.append(verified)
            if verified:
                covered = _mark_covered_words(
                    edges[start : end - window + 1], verified, window
                )
                texts[row], n_removed[row] = (
                    _remove_covered_words(words, row, covered),
                    covered.sum(),
                )
        spans_type = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text": pa.array(texts, block["text"].type),
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": pa.array(spans, spans_type),
                "carried": block["carried"],
            }
        )

    span_ddl = ", ".join(f"{name} long" for name in _SPAN_FIELDS)
    schema = f"doc_id long, text string, n_words long, n_removed long, spans array<struct<{span_ddl}>>"
    return map_blocks(
        docs, remove_spans, f"{schema}, {docs.select('carried').schema.toDDL()}"
    )


def _hash_passage(words: TokenizedTexts, first: int, count: int) -> bytes:
    passage = words.data[words.starts[first] : words.ends[first + count - 1]]
    return blake2b(b" ".join(passage.split()), digest_size=16).digest()


def _mark_covered_words(
    edges: np.ndarray, spans: list[dict], window: int
) -> np.ndarray:
    """Return a mask of the document's words covered by any occurrence of an edge in ``spans``."""
    span_edges = [
        edges[span["start"] : span["start"] + span["words"] - window + 1]
        for span in spans
    ]
    is_repeated = find_sorted_indices(np.sort(np.concatenate(span_edges)), edges) >= 0
    return np.convolve(is_repeated, np.ones(window, bool))


def _remove_covered_words(words: TokenizedTexts, row: int, covered: np.ndarray) -> str:
    """Return the text at ``row`` without the covered words and their trailing whitespace."""
    start = words.text_starts[row]
    end = words.text_starts[row + 1] - 1
    word_starts = np.append(
        words.starts[words.offsets[row] : words.offsets[row + 1]], end
    )
    transitions = np.diff(covered, prepend=False, append=False)
    bounds = [start, *word_starts[transitions], end]
    remaining = b"".join(
        words.data[a:b] for a, b in zip(bounds[0::2], bounds[1::2], strict=True)
    )
    return (remaining.rstrip() if covered[-1] else remaining).decode()
