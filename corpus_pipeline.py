"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves the schema of the documents table.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.documents import ID, ROW, TEXT, nest_columns, unnest_columns
from ridelens.llm.exact_dedup import drop_exact_duplicates
from ridelens.llm.jaccard_join import drop_near_duplicates
from ridelens.llm.packing import assemble_sequences, assign_sequences
from ridelens.llm.plans import (
    SEQUENCE_TOKENS,
    read_documents,
    in_toxicity_holdout,
    read_training_labels,
    build_training_pieces,
)
from ridelens.llm.substring_dedup import remove_repeated_passages
from ridelens.llm.tokens import IDS
from ridelens.llm.toxicity import ToxicityClassifier
from ridelens.session import build_session
from ridelens.sources.storage import Location, stage
from ridelens.sources.versions import publish_tables, get_published_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text a weakly supervised classifier flags as toxic. Null text is treated as empty."""
    return ToxicityClassifier.fit(
        docs, read_training_labels(spark, sf_dir, in_toxicity_holdout())
    ).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace differences, keeping the smallest id. Null text is treated as empty.

    Rows with a null id are dropped. Among rows with the same id, only the one with the greatest text is considered.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles.

    Texts with no words never match and are kept. Null and duplicate ids are handled as in `remove_exact_copies`.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Documents emptied by the removal are dropped, and `n_chars` is recomputed for modified texts. All other rows
    are unchanged, including those with null or blank text.
    """
    deduped_df = remove_repeated_passages(nest_columns(docs), window=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_cols = [F.col(TEXT)]
    if "n_chars" in docs.columns:
        text_length = F.length(TEXT).cast(docs.schema["n_chars"].dataType)
        updated_cols.append(
            F.when(F.col("n_removed") > 0, text_length)
            .otherwise(F.col(ROW)["n_chars"])
            .alias("n_chars")
        )
    return unnest_columns(deduped_df.select(ROW, *updated_cols), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence.

    Every document yields at least one piece; null or empty text yields only the end token. Use
    `assemble_sequences` to concatenate the pieces.
    """
    packed_df = assign_sequences(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        ID, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", IDS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("substring_dedup", remove_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work: str
) -> dict[str, DataFrame]:
    """Run all stages, checkpoint each result under `work`, and return the results keyed by stage name.

    Completed stages are skipped so that an interrupted job can resume. Different input documents therefore
    need a different `work` directory.
    """
    docs, results = read_documents(spark, sf_dir), {}
    for name, stage_fn in STAGES:
        path = f"{work}/{name}"
        if not get_published_folder(spark, path):
            publish_tables(spark, path, {"rows": stage_fn(spark, docs, sf_dir)})
        docs = results[name] = spark.read.parquet(
            f"{get_published_folder(spark, path)}/rows.parquet"
        )
    return results


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline, write one row per sequence, and print row counts for the input, checkpoints and output."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, tokenise and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work",
        help="keep each stage's result in this folder, and skip stages that are there",
    )
    options = parser.parse_args(arguments)
    spark = build_session()
    if Location(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    checkpoints = (
        run_with_checkpoints(spark, options.tables, options.work)
        if options.work
        else {}
    )
    assemble_sequences(
        checkpoints["packing"] if checkpoints else run(spark, options.tables)
    ).write.parquet(options.output)
    tables = {
        "documents": read_documents(spark, options.tables),
        **checkpoints,
        "output": spark.read.parquet(options.output),
    }
    print(json.dumps({name: table.count() for name, table in tables.items()}))


if __name__ == "__main__":
    main()
