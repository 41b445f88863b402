"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages except the last preserve their input columns, regardless of name. Texts are never
truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from zoneflow.llm import jaccard, mixing, packing, quality, queries
from zoneflow.llm.frames import shuffles_released, row_as_struct, with_stored_position
from zoneflow.scratch import IterationStore, scratch_scope
from zoneflow.session import build_session, tune


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop documents that score below the threshold.

    The threshold is inclusive. Null and empty texts are scored from the model's bias alone, and duplicate rows get
    the same score. If there are no usable labels, all documents are kept.
    """
    model = quality.train(docs, queries.read_training_labels(spark, sf_dir))
    scored_df = model.score(docs.select(row_as_struct(docs), "text"))
    return scored_df.filter(col("score") >= queries.LEAST_QUALITY).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    Texts with no words never count as duplicates. One row is kept per ID, and rows with a null ID are dropped.
    """
    tune(spark)
    canonical_ids_df = (
        jaccard.find_near_duplicate_groups(docs)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_df = docs.select(row_as_struct(docs), "doc_id").join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        expr("sha2(coalesce(string(row.text), ''), 256)")
    )
    return (
        canonical_df.withColumn("version", row_number().over(dedup_window))
        .filter("version = 1")
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave as many documents as possible while weighting each source by the square root of its size.

    Null is treated as a regular source. Duplicate rows count as separate documents and stay together.
    """
    tune(spark)
    return mixing.interleave(docs, mixing.compute_temperature_targets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents and return one row per piece with its token IDs, sequence position and training step.

    Steps follow the storage order of the documents, which is set by the mixing stage. A null or empty text yields
    only the end-of-text token, duplicate rows are packed separately, and rows with a null ID are dropped.
    """
    tune(spark)
    ordered_df = with_stored_position(docs, "doc_id", "text")
    return queries.explode_pieces(
        packing.pack(ordered_df, queries.load_word_vocabulary(), position="position")
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint_store = IterationStore(spark, "corpus")
    for _, stage in STAGES:
        with scratch_scope(), shuffles_released(spark):
            docs = checkpoint_store.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument(
        "corpus", help="a folder with the Parquet tables documents and labels"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.out)
