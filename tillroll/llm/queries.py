"""Production configurations of the text operators, run on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
    xxhash64,
)

from tillroll.llm.decontamination import find_benchmark_matches
from tillroll.llm.interpolation import compute_interpolated_scores
from tillroll.llm.jaccard import cluster_near_duplicates
from tillroll.llm.mixing import MixtureConfig, mix_sources
from tillroll.llm.perplexity import perplexity_filter
from tillroll.llm.quality_rules import evaluate_quality
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.toxicity import fit_toxicity, score_toxicity

# Sources in each curated domain. All other sources default to "web".
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
MIXTURE_CONFIG = MixtureConfig(
    weights={
        "domain": {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15},
        "lang": {"en": 3.0},
    },
    max_epochs=3,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source."""
    domain_cases = (
        when(col("source").isin(*sources), name) for name, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    best_match = get("matches", 0)
    return find_benchmark_matches(*tables).select(
        *("doc_id", "contaminated"),
        size("matches").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["overlap"], lit(0.0)).alias("overlap"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across documents; return word counts and the remaining text's hash."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    # Only whitespace that is not already a single space needs replacing.
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on six of seven folds."""
    return compute_interpolated_scores(
        read_table(spark, data_dir, "documents"), _is_held_out(folds=7)
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus according to ``MIXTURE_CONFIG``."""
    return mix_sources(
        with_domain(read_table(spark, data_dir, "documents")), MIXTURE_CONFIG
    )


def perplexity_quality(
    spark: SparkSession, data_dir: str, max_trusted: int = 5_000
) -> DataFrame:
    """Return each document's perplexity and filter decision.

    The model is trained on up to ``max_trusted`` documents labelled good, sampled by id hash.
    """
    docs = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_trusted)
    return perplexity_filter(
        docs, trusted=docs.join(broadcast(sampled_ids), "doc_id", "semi")
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity probability under a model fit on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def _is_held_out(folds: int) -> Column:
    """Flag the held-out fold, using a CRC32 of the id so any engine can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % folds == 2
