"""What the operators share about tables of documents, which have at least `doc_id` and `text`."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import MEGABYTE, ROW_BYTES

# The type of `row_key`.
ROW_KEY = "struct<doc_id: bigint, version: bigint>"


def text_or_empty() -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Only `doc_id` and a valid, non-null `text`, so that no other column can get in the way."""
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return documents.select(F.col("doc_id").cast("long"), text)


def estimate_text_bytes(texts: DataFrame) -> int:
    """What the rows of `texts_of` weigh in a task's memory, in all."""
    return (
        texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 0
    )


def compute_task_count(rows: DataFrame, size: int, most_bytes: int) -> int:
    """The fewest tasks for `size` bytes that get `most_bytes` at most and leave no core idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    needed = math.ceil(size / most_bytes)
    return max(1, needed, min(cores * math.ceil(needed / cores), size // MEGABYTE))


def row_key() -> Column:
    """Tells rows apart even where ids are null or repeated, unless the texts are equal too."""
    version = F.xxhash64(text_or_empty())
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), version.alias("version")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """The name, behind as many underscores as it takes to differ from every column."""
    while name in map(str.lower, rows.columns):
        name = f"_{name}"
    return name


def join_annotations(
    documents: DataFrame,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Set columns of each document from its findings, given as a `row_key` and an array.

    A document without findings has an empty array. Columns of the same names are replaced.
    """
    key = unique_column_name(documents, "key")
    found = unique_column_name(documents, "found")
    joined = documents.join(findings.toDF(key, found), row_key() == F.col(key), "left")
    return joined.withColumns(columns(F.coalesce(found, F.array()))).drop(key, found)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, even if the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
