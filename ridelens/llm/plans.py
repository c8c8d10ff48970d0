"""Predefined queries `(spark, folder) -> DataFrame` over a folder with `documents` and `labels` tables."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.arrays import from_binary
from ridelens.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from ridelens.llm.documents import ID, TEXT, annotate, select_id_and_text
from ridelens.llm.exact_dedup import find_exact_duplicates
from ridelens.llm.host_rules import apply_host_rules
from ridelens.llm.jaccard_join import similarity_components
from ridelens.llm.language_id import LanguageModel, read_pieces
from ridelens.llm.packing import assign_sequences, split_into_pieces
from ridelens.llm.quality_classifier import QualityClassifier
from ridelens.llm.substring_dedup import remove_repeated_passages
from ridelens.llm.token_files import read_token_files, write_token_files
from ridelens.llm.tokens import (
    IDS,
    TOKEN_DTYPE,
    token_count,
    tokenize,
    resolve_tokenizer_path,
)
from ridelens.llm.toxicity import ToxicityClassifier
from ridelens.llm.training import in_fold
from ridelens.sources.storage import create_scratch_folder

SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_training_labels(
    spark: SparkSession, folder: str, held_out: Column
) -> DataFrame:
    """Read the `labels` table, excluding held-out rows."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)


def in_toxicity_holdout() -> Column:
    """Return a predicate for the fifth of documents whose toxicity labels are held out from training."""
    return in_fold(5, 0)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise documents with word-level BPE (end id 0), split them to fit a sequence, and checksum each piece."""
    pieces = split_into_pieces(
        tokenize(docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=0),
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", F.crc32(IDS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(3, 1)
    scored = QualityClassifier.fit(
        docs, read_training_labels(spark, folder, held_out)
    ).score(docs)
    return scored.select(ID, held_out.alias("held_out"), "score", "predicted")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Huffman-coded byte-level BPE ids (end id 2), then read them back and checksum them."""
    path = f"{create_scratch_folder(spark)}/tokens"
    write_token_files(
        tokenize(
            read_documents(spark, folder),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            end_id=2,
        ),
        path,
    )
    return read_token_files(spark, path).select(
        ID, "start", "n_tokens", F.crc32(IDS).alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic by weak supervision, holding out a fifth of the labels."""
    docs = read_documents(spark, folder)
    scored = ToxicityClassifier.fit(
        docs, read_training_labels(spark, folder, in_toxicity_holdout())
    ).score(docs)
    return scored.select(
        ID, in_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(4, 2)
    model = LanguageModel.fit(
        docs.filter(~held_out),
        read_pieces(resolve_tokenizer_path("piece_bpe_32k.model")),
    )
    return model.predict(docs).select(
        ID, held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    return similarity_components(
        read_documents(spark, folder), shingle_words=4, threshold=0.85
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-word passages repeated from earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        select_id_and_text(read_documents(spark, folder)), window=50
    )
    words = F.trim(
        F.regexp_replace(
            F.coalesce(TEXT, F.lit("")), r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        ID, "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence id and offset."""
    return assign_sequences(
        build_training_pieces(read_documents(spark, folder)).drop(IDS), SEQUENCE_TOKENS
    )


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is kept."""
    return find_exact_duplicates(read_documents(spark, folder))


def host_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's rule metrics and whether it is kept, given the failure rate of its source."""
    return apply_host_rules(read_documents(spark, folder), host="source").drop(
        "n_lines"
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level BPE ranks, and hash the ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(select_id_and_text(read_documents(spark, folder)), ranks)
    decoded = annotate(
        decode_ids(encoded, ranks), _decimal_digests, "ids_sha256 string", column=IDS
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return decoded.select(ID, token_count().alias("n_tokens"), "ids_sha256", digest)


def _decimal_digests(column: pa.Array) -> list[list[str]]:
    """Return the SHA-256 of each row's ids, formatted as comma-separated decimals."""
    ids, offsets = from_binary(column, TOKEN_DTYPE)
    id_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(ids).cast(pa.string())
    )
    return [
        [
            hashlib.sha256(line.as_buffer()).hexdigest()
            for line in pc.binary_join(id_lists, ",")
        ]
    ]
