"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Rows with a null ``doc_id`` are dropped, rows
are deduplicated by ``doc_id``, and empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillroll.llm.corpus import Corpus
from tillroll.llm.decontamination import find_benchmark_matches
from tillroll.llm.jaccard import cluster_near_duplicates
from tillroll.llm.mixing import mix_sources
from tillroll.llm.quality_rules import evaluate_quality
from tillroll.llm.queries import MIXTURE_CONFIG, read_table, with_domain
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.selection import anti_join_on_doc_id
from tillroll.llm.substrings import remove_repeated_passages

METADATA_COLUMNS = ("lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return _drop_rejected(docs, evaluate_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster, and all documents with no words."""
    return _drop_rejected(
        docs, cluster_near_duplicates(docs).filter("doc_id != component_id")
    )


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents. Drop only documents that lose all their words."""
    stripped_df = remove_repeated_passages(docs, carry=METADATA_COLUMNS)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    remaining_df = stripped_df.filter(
        "n_removed = 0 OR n_removed < n_words"
    ).withColumn("n_chars", n_chars)
    return remaining_df.select("doc_id", "text", *METADATA_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Documents with no words are kept."""
    matches_df = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, matches_df.filter("contaminated"))


def sample_training_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled document and epoch. Train on its first ``tokens_taken`` words."""
    samples_df = mix_sources(with_domain(docs), MIXTURE_CONFIG).drop("lang", "source")
    return Corpus.of(docs, *METADATA_COLUMNS).docs.join(samples_df, "doc_id")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", strip_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", sample_training_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDir(spark, "pipeline") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return anti_join_on_doc_id(Corpus.of(docs, *METADATA_COLUMNS).docs, rejected_df)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the mixture")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, options.data_dir).write.parquet(options.output_dir)
