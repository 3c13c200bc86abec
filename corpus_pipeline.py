"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory.
All but the last preserve the input columns. Each operator defines how it handles malformed rows;
documents whose text is null, blank or emptied by a stage are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.documents import unique_column_name
from cupel.llm.line_templates import drop_recurring_lines
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.packing import pack_documents
from cupel.llm.quality_rules import clean_lines
from cupel.llm.repeats import remove_repeated_substrings
from cupel.llm.tokens import DocumentTokenizer, get_tokenizer_path
from cupel.sources.scratch import materialize, release

# Low enough to catch every repeated passage of 50 words.
MIN_REPEAT_BYTES = 200

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return _apply_text_operator(docs, lambda df: clean_lines(df).filter("kept"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines of each recurring template from all documents but the first."""
    return _apply_text_operator(
        docs, lambda df: drop_recurring_lines(df, keep_first=True)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate passages."""
    return _apply_text_operator(
        docs, lambda df: remove_repeated_substrings(df, MIN_REPEAT_BYTES)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with token IDs, into training sequences."""
    tokenizer = DocumentTokenizer.from_file(get_tokenizer_path(VOCABULARY), END_ID)
    return pack_documents(docs, tokenizer, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take `<sf_dir>/documents.parquet` through all stages, storing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def _apply_text_operator(docs: DataFrame, operator) -> DataFrame:
    """Apply a text operator, drop documents left blank, and recompute `n_chars`.

    Pass-through columns are temporarily renamed so the operator's output cannot overwrite them.
    """
    aliases = [
        (
            name
            if name in ("doc_id", "text", "n_chars")
            else unique_column_name(docs, f"column_{index}")
        )
        for index, name in enumerate(docs.columns)
    ]
    # The explode makes Spark evaluate the new text once for both the filter and the projection.
    transformed = operator(docs.toDF(*aliases)).withColumn(
        "text", F.explode(F.array("text"))
    )
    non_blank = transformed.filter(F.col("text").rlike(r"\S"))
    with_length = non_blank.withColumn("n_chars", F.length("text").cast("long"))
    return with_length.select(*aliases).toDF(*docs.columns)
