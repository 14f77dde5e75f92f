"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

The tokens of a document are the 64-bit hashes of its distinct shingles.

1. Deduplicate identical token sets, then prune sets with too many tokens that occur nowhere else
   to reach the similarity threshold.
2. Assign each set a pivot, the most representative set among those that share its min-hashes.
   Partition each pivot's sets into groups of bounded size and similar set length.
3. Store each group's token union as its row of the matrix.
4. Probe the matrix with each set's rarest tokens. The set's overlap with a candidate group's union
   is an upper bound on its overlap with any member, so the members are compared exactly only if
   that bound is high enough.

Sets that are themselves similar to their pivot form a *family*. They are connected through the
pivot and never compared with each other, so a large cluster of near-duplicates takes linear time.
"""

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    lit,
    log,
    min_by,
    mode,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm import parcels
from tillroll.llm.arrays import (
    distinct,
    find_sorted_indices,
    mix64,
    lengths_to_offsets,
    find_runs,
    assign_shards,
)
from tillroll.llm.components import find_connected_components
from tillroll.llm.corpus import Corpus, map_blocks
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.selection import join_on_doc_id
from tillroll.llm.words import TokenizedTexts
from tillroll.operators.relational import select_with_pushdown_barrier, skew_join

_NUM_MINHASHES = 5
_TOKENS_PER_PLACE = 1024
_TOKENS_PER_PRODUCT = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in words and the minimum Jaccard ``percent`` for linking two documents."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must lie between 1 and 100"
            )

    def tokens(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts(texts, "lower")
        shingles = words.windows(self.shingle_words)
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        spans = zip(words.offsets.tolist(), counts.tolist(), strict=False)
        return [distinct(shingles[start : start + count]) for start, count in spans]

    def links(
        self, overlap: Column | np.ndarray, summed_sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        return 100 * overlap >= self.percent * (summed_sizes - overlap)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap required to link with a set of equal or greater size."""
        return ceil(size * (2 * self.percent) / (100 + self.percent))

    def band(self, size: Column) -> Column:
        """Return the size band. Linked sets always fall in the same or adjacent bands."""
        return floor(log(size) / math.log(100.1 / self.percent))


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_size: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id).

    Texts are split on ASCII whitespace and A-Z is lower-cased. A text shorter than a shingle counts
    as one shingle. A null or blank text has no shingles and no links. Long texts are not truncated,
    the similarity threshold is inclusive, and empty ``docs`` returns no rows. See :meth:`Corpus.of`
    for the handling of null ids, duplicate ids and extra columns.

    ``count_links`` adds ``n_links``, the number of other documents directly linked to each one.
    This disables the family optimisation, so runtime is quadratic in the size of a near-duplicate
    cluster, though the work is still split into tasks of ``group_size`` by ``group_size`` sets.
    """
    corpus = Corpus.of(docs)
    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        fingerprints = scratch.store(_compute_fingerprints(corpus, similarity))
        deduped = fingerprints.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        deduped = scratch.store(
            deduped.agg(expr("min(doc_id) node"), expr("count(*) copies"))
        )
        sets = scratch.store(
            _build_candidate_sets(corpus, deduped, similarity, scratch)
        )
        members = _assign_groups(sets, similarity, group_size, not count_links, scratch)
        matrix = _build_token_group_matrix(members, scratch)
        matches = scratch.store(
            _verify_candidate_groups(members, matrix, similarity, scratch)
        )

        pivot_edges = members.filter("settled").select("doc_id", "pivot")
        roots = find_connected_components(
            matches.select("doc_id", "root").union(pivot_edges), scratch
        )
        components = deduped.drop("n_shingles").join(roots, "node", "left")
        columns = [coalesce("root", "node", "doc_id").alias("component_id")]
        if count_links:
            link_counts = matches.groupBy(col("doc_id").alias("node")).agg(
                F.sum("links").alias("links")
            )
            components = components.join(link_counts, "node", "left")
            columns += [expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links")]
        labelled = skew_join(fingerprints, components, "fingerprint", how="left")
        return scratch.keep(labelled.select("doc_id", "n_shingles", *columns))


def _compute_fingerprints(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    def fingerprint_block(block: pa.RecordBatch) -> pa.Table:
        sets = similarity.tokens(block["text"])
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": [len(tokens) for tokens in sets],
                "fingerprint": [
                    blake2b(tokens, digest_size=16).digest() for tokens in sets
                ],
            }
        )

    return map_blocks(
        corpus.docs,
        fingerprint_block,
        "doc_id long, n_shingles long, fingerprint binary",
    )


def _count_unshared_tokens(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Count the tokens in each document that occur in no other document.

    Tokens are truncated to 32 bits for the shuffle. Collisions only lower counts, so lose no links.
    """
    n_shards = corpus.pieces(blocks_each=3)
    n_buckets = corpus.pieces(blocks_each=6)

    def shard_tokens(block: pa.RecordBatch) -> pa.Table:
        sets = similarity.tokens(block["text"])
        rows = np.repeat(
            np.arange(len(sets), dtype=np.uint64), [len(tokens) for tokens in sets]
        )
        entries = np.sort(np.concatenate(sets) >> 16 << 16 | rows)
        # Two documents prove that a token is shared, so emit each token at most twice per block.
        keep_mask = np.ones(len(entries), bool)
        keep_mask[2:] = entries[2:] >> 16 != entries[:-2] >> 16
        entries = entries[keep_mask]
        doc_ids = block["doc_id"].to_numpy()[(entries & 0xFFFF).view(np.int64)]
        tokens = entries >> 16 & 0xFFFFFFFF
        return parcels.pack_messages(
            assign_shards(entries, n_shards), token=tokens, doc=doc_ids
        )

    def count_in_shard(messages: pa.Table) -> pa.Table:
        tokens = parcels.unpack_field(messages, "token")
        entries = np.sort(tokens << 31 | np.arange(len(tokens)))
        run_starts, run_lengths = find_runs(entries >> 31)
        singleton_doc_ids = parcels.unpack_field(messages, "doc")[
            entries[run_starts[run_lengths == 1]] & 0x7FFFFFFF
        ]
        ids, counts = np.unique(singleton_doc_ids, return_counts=True)
        return parcels.pack_messages(
            assign_shards(mix64(ids), n_buckets), doc=ids, private=counts
        )

    def sum_by_doc(messages: pa.Table) -> pa.Table:
        counts = pa.table(
            {name: parcels.unpack_field(messages, name) for name in ("doc", "private")}
        )
        sums = counts.group_by("doc", use_threads=False).aggregate([("private", "sum")])
        return pa.table({"doc_id": sums["doc"], "private": sums["private_sum"]})

    sharded_tokens = map_blocks(
        corpus.docs, shard_tokens, parcels.schema("token", "doc")
    )
    counts = sharded_tokens.groupBy("address").applyInArrow(
        count_in_shard, parcels.schema("doc", "private")
    )
    return counts.groupBy("address").applyInArrow(
        sum_by_doc, "doc_id long, private long"
    )


def _build_candidate_sets(
    corpus: Corpus,
    deduped: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return tokens and min-hashes for the distinct sets with enough shared tokens to link."""
    distinct_sets = deduped.withColumnRenamed("node", "doc_id")
    with_counts = distinct_sets.join(
        _count_unshared_tokens(corpus, similarity), "doc_id", "left"
    )
    size = col("n_shingles")
    n_unshared = coalesce("private", lit(0))
    candidates = with_counts.filter(
        100 * (size - n_unshared) >= similarity.percent * size
    )
    candidates = scratch.store(
        candidates.select("doc_id", "copies", (n_unshared / size).alias("oddity"))
    )

    def compute_signatures(block: pa.RecordBatch) -> pa.Table:
        sets = similarity.tokens(block["text"])
        tokens, offsets = np.concatenate(sets), lengths_to_offsets(
            [len(tokens) for tokens in sets]
        )
        min_hashes = [
            np.minimum.reduceat(mix64(tokens + i), offsets[:-1])
            for i in range(_NUM_MINHASHES)
        ]
        columns = {name: block[name] for name in ("doc_id", "copies", "oddity")}
        columns["size"] = np.diff(offsets)
        columns["tokens"] = pa.ListArray.from_arrays(offsets, tokens.view(np.int64))
        columns["min_hashes"] = list(np.stack(min_hashes, axis=1).view(np.int64))
        return pa.table(columns)

    schema = "doc_id long, copies long, oddity double, size long"
    schema += ", tokens array<long>, min_hashes array<long>"
    return map_blocks(
        join_on_doc_id(corpus.docs, candidates), compute_signatures, schema
    )


def _assign_groups(
    sets: DataFrame,
    similarity: SimilarityConfig,
    group_size: int,
    use_families: bool,
    scratch: ScratchDir,
) -> DataFrame:
    """Assign each set a ``pivot``, ``group`` and ``family``; ``settled`` sets link to the pivot."""
    min_hashes = sets.select(
        "doc_id", "oddity", "copies", explode("min_hashes").alias("min_hash")
    )
    representative = min_by("doc_id", struct("oddity", -col("copies"), "doc_id")).alias(
        "pivot"
    )
    votes = skew_join(
        min_hashes, min_hashes.groupBy("min_hash").agg(representative), "min_hash"
    )
    doc_pivots = votes.groupBy("doc_id").agg(
        mode("pivot", deterministic=True).alias("pivot")
    )

    pivots = sets.selectExpr(
        "doc_id AS pivot", "size AS pivot_size", "tokens AS pivot_tokens"
    )
    overlap = F.size(array_intersect("tokens", "pivot_tokens")).cast("long")
    matches_pivot = expr("doc_id = pivot") | similarity.links(
        overlap, expr("size + pivot_size")
    )
    assigned_sets = skew_join(sets.join(doc_pivots, "doc_id"), pivots, "pivot").select(
        *("doc_id", "copies", "size", "tokens", "pivot"),
        (lit(use_families) & matches_pivot).alias("settled"),
        similarity.band(col("size")).alias("band"),
    )
    assigned_sets = scratch.store(assigned_sets)

    # Large sets count as several members, which also bounds each group's size in bytes.
    group_keys = ["pivot", "settled", "band"]
    weighted_size = F.sum(ceil(col("size") / _TOKENS_PER_PLACE))
    split_counts = assigned_sets.groupBy(*group_keys).agg(
        ceil(weighted_size / group_size).alias("pieces")
    )
    members = skew_join(
        assigned_sets,
        scratch.store(split_counts.filter("pieces > 1")),
        *group_keys,
        how="left",
    )
    group = xxhash64(*group_keys, pmod(xxhash64("doc_id"), "pieces"))
    family = when(col("settled"), xxhash64("pivot")).otherwise(group)
    return members.withColumns({"group": group, "family": family})


def _build_token_group_matrix(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each group's token ``union``, rarest first, excluding tokens unique to one family."""
    group_keys = ["group", "family", "band"]
    union = array_distinct(flatten(collect_list("tokens"))).alias("union")
    unions = scratch.store(members.groupBy(*group_keys).agg(union))
    postings = unions.select(*group_keys, explode("union").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("groups"),
        (F.min("family") != F.max("family")).alias("bridges"),
    )
    shared_tokens = scratch.store(token_stats.filter("bridges").drop("bridges"))
    rarest_first = sort_array(collect_list(struct("groups", "token")))["token"]
    matrix = (
        skew_join(postings, shared_tokens, "token")
        .groupBy(*group_keys)
        .agg(rarest_first.alias("union"))
    )
    return scratch.store(matrix)


def _find_candidate_groups(
    members: DataFrame,
    matrix: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Pair each set with every ``target`` group in another family whose union it overlaps enough.

    The smaller set of a pair is the query side, since a larger fraction of its tokens must overlap.
    """
    min_overlap = similarity.least_overlap(col("size"))
    queries = select_with_pushdown_barrier(
        members.join(matrix.select("group", "union"), "group"),
        *("doc_id", "copies", "size", "group", "family", "band"),
        array_intersect("union", "tokens").alias("tokens"),
    )
    queries = scratch.store(queries.filter(F.size("tokens") >= min_overlap))

    # Prefix filter: a group with none of a set's rarest tokens cannot reach the minimum overlap.
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    probes = queries.select(
        "group", "family", "band", explode(prefix).alias("token")
    ).distinct()
    probes = probes.withColumn("band", explode(array("band", col("band") + 1)))
    targets = matrix.selectExpr(
        "`group` AS target", "family AS other", "band", "`union`"
    )
    postings = targets.select(
        "target", "other", "band", explode("union").alias("token")
    )
    # Join on families before groups to avoid enumerating the many group pairs within one family.
    family_matches = skew_join(
        probes, postings.drop("target").distinct(), "token", "band"
    )
    pairs = skew_join(
        family_matches.filter("family != other"), postings, "token", "band", "other"
    )
    pairs = scratch.store(pairs.select("group", "target").distinct())

    unions = skew_join(pairs, targets.select("target", "union"), "target")
    upper_bound = F.size(array_intersect("tokens", "union"))
    return skew_join(unions, queries, "group").filter(upper_bound >= min_overlap)


def _verify_candidate_groups(
    members: DataFrame,
    matrix: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each linked set's ``links`` count and lowest ``root`` per candidate group pair."""
    columns = ["group", "target", "doc_id", "copies", "size", "tokens"]
    cross_group = _find_candidate_groups(members, matrix, similarity, scratch).select(
        *columns
    )
    within_group = (
        members.filter("NOT settled")
        .withColumn("target", col("group"))
        .select(*columns)
    )
    queries = scratch.store(cross_group.union(within_group))
    target_members = members.withColumnRenamed("group", "target")
    targets = skew_join(
        queries.select("group", "target").distinct(), target_members, "target"
    )
    tiles = queries.withColumn("asks", lit(True)).union(
        targets.select(*columns, lit(False))
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["asks"].to_numpy()
        ids, sizes, copies = (
            tile[name].to_numpy() for name in ("doc_id", "size", "copies")
        )
        a, b = np.ix_(np.flatnonzero(is_query), np.flatnonzero(~is_query))
        is_smaller = (sizes[a] < sizes[b]) | (sizes[a] == sizes[b]) & (ids[a] < ids[b])
        tokens = tile["tokens"].combine_chunks()
        overlaps = _count_overlaps(tokens.filter(is_query), tokens.filter(~is_query))
        rows, columns = np.nonzero(
            is_smaller & similarity.links(overlaps, sizes[a] + sizes[b])
        )
        edges = np.stack([a.ravel()[rows], b.ravel()[columns]])
        return _summarise_links(ids[edges], copies[edges])

    schema = "doc_id long, root long, links long"
    return tiles.groupBy("group", "target").applyInArrow(verify_tile, schema)


def _count_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Count the tokens shared by each pair of left and right sets using binary matrix products."""
    tokens = [pc.list_flatten(side).to_numpy() for side in (left, right)]
    row_indices = [pc.list_parent_indices(side).to_numpy() for side in (left, right)]
    shared_tokens = np.intersect1d(*map(distinct, tokens), assume_unique=True)
    positions = [
        np.divmod(find_sorted_indices(shared_tokens, side), _TOKENS_PER_PRODUCT)
        for side in tokens
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in range(math.ceil(len(shared_tokens) / _TOKENS_PER_PRODUCT)):
        width = min(len(shared_tokens), _TOKENS_PER_PRODUCT)
        matrices = [np.zeros((count, width), np.float32) for count in overlaps.shape]
        for matrix, rows, (chunk_ids, columns) in zip(
            matrices, row_indices, positions, strict=True
        ):
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _summarise_links(edges: np.ndarray, copies: np.ndarray) -> pa.Table:
    """Aggregate edges into one row per set. Both arguments have one column per edge."""
    ids, nodes = np.unique(edges, return_inverse=True)
    src, dst = nodes.ravel(), nodes[::-1].ravel()
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[::-1].ravel())
    roots = np.arange(len(ids))
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table({"doc_id": ids, "root": ids[roots], "links": link_counts})
