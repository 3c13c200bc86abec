"""Jobs that run each operator with production settings and replace large outputs with digests.

The source directory contains `documents`, `labels`, `embeddings` and `conversations`, each stored
as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.line_templates import drop_recurring_lines
from cupel.llm.near_duplicates import near_duplicate_groups
from cupel.llm.packing import pack_documents
from cupel.llm.quality_rules import clean_lines
from cupel.llm.repeats import remove_repeated_substrings
from cupel.llm.sentence_pieces import PieceModel, encode_pieces
from cupel.llm.token_files import read_token_files, write_token_files
from cupel.llm.tokens import TOKEN_ID_DTYPE, DocumentTokenizer, get_tokenizer_path
from cupel.llm.toxicity import fit_toxicity, score_toxicity
from cupel.llm.vector_search import quantize, top_matches
from cupel.sources.scratch import create_scratch_folder


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, excluding the 25% `held_out` split from training.

    Rows with a null id are scored but never held out.
    """
    documents = _read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(
        documents, _read_table(spark, source, "labels").filter(~is_held_out)
    )
    scores = score_toxicity(documents, model, threshold=0.3)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        _read_table(spark, source, "documents"), shingle_words=4, similarity=0.8
    )


def repeated_passages(
    spark: SparkSession, source: str, with_text: bool = False
) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return per-document removal statistics.

    `n_bytes` is the original size. `with_text` adds the remaining `text`, which is cut at character
    boundaries, whereas the counts and the digest are byte-based.
    """
    span_lengths = F.transform("spans", lambda span: span["stop"] - span["start"])
    return remove_repeated_substrings(
        _read_table(spark, source, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        *(["text"] if with_text else []),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by inner product, after quantization."""
    vector = quantize(F.col("embedding"), 256).alias("vector")
    vectors = _read_table(spark, source, "embeddings").select("vec_id", vector)
    return top_matches(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line cleaning."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removed_count = _array_size("removed_lines").alias("n_removed_lines")
    cleaned = clean_lines(_read_table(spark, source, "documents"))
    return cleaned.select(
        "doc_id", *metric_columns, "base_failed", "kept", removed_count, "lost_chars"
    )


def piece_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and their decoded text."""
    model = PieceModel.from_file(get_tokenizer_path("piece_bpe_32k.model", tokenizers))
    return encode_pieces(
        _read_table(spark, source, "documents"), model, decoded=True
    ).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizers)
    tokenizer = DocumentTokenizer.from_file(tokenizer_path, end_id=2)
    return _with_checksum(
        pack_documents(_read_table(spark, source, "documents"), tokenizer, 4096)
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token files to `target` or scratch space, then read back and checksum each document."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizers)
    tokenizer = DocumentTokenizer.from_file(tokenizer_path, end_id=0)
    target = target or create_scratch_folder(spark).path
    write_token_files(_read_table(spark, source, "documents"), tokenizer, target)
    return _with_checksum(read_token_files(spark, target))


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents and return the cleaned text."""
    cleaned = drop_recurring_lines(_read_table(spark, source, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", _array_size("dropped_lines").alias("n_dropped"), "text"
    )


def _read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("long")


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
