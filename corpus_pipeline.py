"""Build a training mix: filter toxicity, deduplicate lines and documents, decontaminate, then mix sources.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``. ``DATA_DIR`` contains the tables ``documents``,
``labels`` and ``benchmark``.

Every stage processes texts of any length without truncation, returns no rows for empty input, and drops input
columns outside ``DOCUMENT_COLUMNS``. Nulls in ``lang``, ``source`` or ``n_chars`` are passed through.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import benchmark_overlaps
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.mixing import mix_by_weight
from tickloom.llm.near_duplicates import simhash_components
from tickloom.llm.toxicity import is_held_out, score_toxicity, train_toxicity_model
from tickloom.runtime import get_session, get_shared_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    return docs.groupBy("doc_id").agg(F.max(F.struct(*DOCUMENT_COLUMNS)).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    train_labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~is_held_out(F.col("doc_id"))
    )
    scored_docs = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    return scored_docs.filter(F.col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars`` and drop documents that become blank as a result."""
    is_changed = F.col("n_removed") > 0
    return (
        remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each SimHash connected component.

    Texts without words form one component. Duplicate rows collapse to one, and rows with a null ``doc_id`` are dropped.
    """
    components = simhash_components(docs, shingle_words=3, max_distance=2)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return _deduplicate_by_id(docs.join(canonical_ids, "doc_id", "left_semi")).select(
        "row.*"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    overlaps = benchmark_overlaps(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    contaminated_ids = overlaps.select("doc_id").distinct()
    return docs.select(*DOCUMENT_COLUMNS).join(contaminated_ids, "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight and return one row per copy, with a 1-based ``copy`` index.

    Copy counts are summed per ``doc_id``. Texts without words and rows with a null ``doc_id`` are excluded.
    """
    counts = (
        mix_by_weight(docs)
        .filter(F.col("copies") > 0)
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        _deduplicate_by_id(docs)
        .join(counts, "doc_id")
        .select(
            "row.*",
            F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each output in the shared directory for the next stage."""
    staging_dir = f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    run(get_session(), data_dir).write.parquet(out_dir)
