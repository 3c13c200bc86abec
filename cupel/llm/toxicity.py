"""Score document toxicity by the log-likelihood ratio of toxic and non-toxic language models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import MEGABYTE, Batches, rebatch_by_size, limit_arrow_batch_size
from cupel.llm.documents import select_texts
from cupel.llm.kneser_ney import ClassModels, fit_class_models
from cupel.sources.scratch import materialize, release


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the Platt scaling parameters for their log-likelihood ratio."""

    classes: ClassModels
    slope: float
    intercept: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    max_entries: int = 200_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Trains on the full texts of at most `max_examples` labelled ids, sampled by id hash, and keeps
    at most `max_entries` n-grams of each kind. Both limits bound the broadcast size.

    Null labels and labels with a null or unmatched id are ignored. An id with conflicting labels is
    treated as toxic. If either class has no examples, every text scores the smoothed toxic prior.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = select_texts(documents)
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id").select("is_toxic", "text")
    )
    models = fit_class_models(examples, max_entries)
    log_ratios = _log_likelihoods(examples, models).select(
        "is_toxic", F.round(_log_likelihood_ratio(), 4).alias("gap")
    )
    histogram = log_ratios.groupBy("gap", "is_toxic").count().toArrow()
    release(examples)
    histogram = histogram.sort_by([("gap", "ascending"), ("is_toxic", "ascending")])
    return ToxicityModel(
        models, *_fit_platt_scaling(*(col.to_numpy() for col in histogram.columns))
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], `predicted` label and mean log-likelihoods.

    Scores depend only on the full text. Null text is treated as empty and scores like a text with
    no informative words. Rows with null or duplicate ids are scored normally. No shuffle is needed.
    """
    limit_arrow_batch_size(documents.sparkSession)
    score = 1 / (1 + F.exp(-model.slope * _log_likelihood_ratio() - model.intercept))
    return _log_likelihoods(select_texts(documents), model.classes).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def _log_likelihood_ratio() -> Column:
    return F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")


def _log_likelihoods(texts: DataFrame, models: ClassModels) -> DataFrame:
    """Replace `text` with its mean log-likelihood under each class model."""
    columns = ["toxic_log_likelihood", "ordinary_log_likelihood"]

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", MEGABYTE):
            scored = batch.drop_columns("text")
            for name, values in zip(
                columns, models.log_likelihoods(batch["text"]).T, strict=True
            ):
                scored = scored.append_column(name, pa.array(values))
            yield scored

    schema = texts.drop("text").withColumns(dict.fromkeys(columns, F.lit(0.0))).schema
    return texts.mapInArrow(score_partition, schema)


def _fit_platt_scaling(
    log_ratios: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to smoothed labels and return its slope and intercept."""
    n_toxic = counts[is_toxic].sum()
    n_nontoxic = counts[~is_toxic].sum()
    params = np.array([0.0, np.log((n_toxic + 1) / (n_nontoxic + 1))])
    if not n_toxic or not n_nontoxic or np.ptp(log_ratios) == 0:
        return tuple(params.tolist())
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_nontoxic + 2))
    features = np.column_stack([log_ratios, np.ones_like(log_ratios)])

    def log_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ params))
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (counts * (probs - targets))
        params = min(
            (params - step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return tuple(params.tolist())
