"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the tables `documents`, `labels` and
`benchmark`. Its output is checkpointed as Parquet and becomes the next stage's `docs`, so losing an
executor never requires recomputing more than one stage.

All stages except the last preserve the input columns. Documents with null or empty text pass
through unchanged and are then excluded from mixing, since they have no words. Duplicate rows pass
through together and count once in the mix. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from gustline.llm.decontamination import Decontaminator
from gustline.llm.jaccard import JaccardJoin
from gustline.llm.queries import plan_cyclic_weight_mix, train_toxicity_with_holdout
from gustline.llm.secret_scan import SecretScanner, generate_training_samples
from gustline.session import build_session
from gustline.sources.dataset import Dataset
from gustline.sources.scratch import RollingCheckpoint, write_once


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled data and drop documents with toxicity probability > 0.5."""
    dataset = Dataset(spark, sf_dir)
    return train_toxicity_with_holdout(
        dataset.table("documents"), dataset.table("labels")
    ).remove_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return Decontaminator().decontaminate(
        docs, Dataset(spark, sf_dir).table("benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping any documents."""
    scanner = SecretScanner.train(generate_training_samples(docs))
    redacted = scanner.redact(docs.select("text", struct("*").alias("document")))
    text, document = col("text"), col("document")
    updated_doc = document.withField("text", text).withField(
        "n_chars", length(text).cast("long")
    )
    output_doc = when(text != document["text"], updated_doc).otherwise(document)
    return redacted.select(inline(array(output_doc)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight: one row per sample, with `shard`, `position`, `epoch`, `words`."""
    return (
        plan_cyclic_weight_mix(docs)
        .shards(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping at most two stage outputs in scratch storage."""
    docs = Dataset(spark, sf_dir).table("documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store_only(spark, partial(stage, spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Run all stages, write each output to its own subfolder, and return the outputs by stage name.

    Completed stages are skipped, so an interrupted run resumes where it left off. An output folder
    is therefore tied to one input: use a new folder when the input tables change.
    """
    docs = Dataset(spark, sf_dir).table("documents")
    results = {}
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        docs = results[name] = write_once(spark, f"{folder}/{name}", run_stage)
    return results


def main(argv: list[str] | None = None) -> None:
    """Run `publish` from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    args = parser.parse_args(argv)
    for name, df in publish(build_session(), args.data, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
