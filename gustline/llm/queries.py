"""Queries that run the corpus operators on a directory of tables, each taking `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html). Spans and lists are returned as
digests or delimited strings so that results are easy to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    row_number,
    sha2,
    size,
    transform,
)

from gustline.llm.decontamination import Decontaminator
from gustline.llm.jaccard import JaccardJoin
from gustline.llm.line_rules import LineRules
from gustline.llm.mixing import MixPlan, MixPlanner, compute_document_sizes
from gustline.llm.quality_model import train_quality, with_statistics
from gustline.llm.secret_scan import (
    PATTERN_KINDS,
    SecretScanner,
    generate_training_samples,
)
from gustline.llm.toxicity import ToxicityModel, train_toxicity
from gustline.llm.warc import page_index, read_warc, write_warc
from gustline.sources.dataset import Dataset
from gustline.sources.scratch import materialize, create_scratch_folder


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the page index."""
    archive_dir = create_scratch_folder(spark)
    write_warc(Dataset(spark, data_dir).table("pages"), archive_dir)
    return page_index(read_warc(spark, archive_dir, with_payload=False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for evaluation."""
    dataset = Dataset(spark, data_dir)
    documents = dataset.table("documents")
    scored_df = train_toxicity_with_holdout(documents, dataset.table("labels")).score(
        documents
    )
    return scored_df.select(
        *_prediction_columns(col("toxicity.score"), 0.5, held_out=_in_fold(0, of=5)),
        size("toxicity.passages").alias("n_passages"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster (75% Jaccard similarity, 5-word shingles)."""
    return JaccardJoin().components(Dataset(spark, data_dir).table("documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels for evaluation."""
    dataset = Dataset(spark, data_dir)
    held_out = _in_fold(2, of=4)
    statistics_df = materialize(
        with_statistics(dataset.table("documents")).select("doc_id", "statistics")
    )
    scored_df = train_quality(
        statistics_df, dataset.table("labels").filter(~held_out)
    ).score(statistics_df)
    return scored_df.select(*_prediction_columns(col("quality"), 0.7, held_out))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in benchmark 13-grams, and the matching items."""
    dataset = Dataset(spark, data_dir)
    report_df = Decontaminator().report(
        dataset.table("documents"), dataset.table("benchmark")
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return pattern match counts, their digest and all spans."""
    documents = Dataset(spark, data_dir).table("documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        entries = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    scanner = SecretScanner.train(generate_training_samples(documents))
    return scanner.scan(documents, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the line rules, along with its quality metrics."""
    evaluated_df = LineRules().apply(
        Dataset(spark, data_dir).table("documents").select("doc_id", "text")
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_for").alias("n_removed_lines"),
        "lost_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a mix the same size as the corpus."""
    return plan_cyclic_weight_mix(
        Dataset(spark, data_dir).table("documents")
    ).per_document()


def train_toxicity_with_holdout(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train the toxicity model, excluding the held-out 20% of the labels."""
    return train_toxicity(documents, labels.filter(~_in_fold(0, of=5)))


def plan_cyclic_weight_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with weights cycling through 1, 2, 3 over the sorted sources (nulls last)."""
    sizes = compute_document_sizes(documents)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = (
        sizes.select("source").distinct().withColumn("weight", source_index % 3 + 1)
    )
    return MixPlanner().plan(sizes, weights)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _prediction_columns(
    score: Column, threshold: float, held_out: Column
) -> list[Column]:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), held_out.alias("held_out"), score.alias("score"), predicted]
