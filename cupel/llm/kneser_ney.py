"""Pruned Kneser-Ney bigram models for toxic and ordinary text, with a shared backoff distribution.

For a class c, with d(n) = max(n - discount, 0):

    P_c(word | previous) = d(pairs_c(previous, word)) / pairs_c(previous) + backoff * P_c(word)
    P_c(word)            = d(contexts_c(word)) / contexts_c               + backoff * P_shared(word)

`contexts` and `pairs` are continuation counts: the number of distinct words preceding a word or a
bigram, respectively. Duplicate texts therefore add no weight. `P_shared` is estimated from the
contexts of both classes combined. Class-specific counts are kept only for n-grams that are
significantly more frequent in toxic text. All other probability mass goes to the `backoff` weight,
so rare n-grams, topics and languages are scored from the shared counts and favor neither class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cupel.llm.batches import MEGABYTE, Batches, flatten_bytes, rebatch_by_size
from cupel.llm.words import Words
from cupel.sources.scratch import materialize, release

CLASSES = ["toxic", "ordinary"]
DISCOUNT = 0.75

# An n-gram is discriminative if its rate in toxic text exceeds `_LEAST_RATIO` times its rate in
# ordinary text, even with both counts off by `_DEVIATIONS` standard deviations.
_LEAST_RATIO, _DEVIATIONS = 3.0, 3.0

# A word id is the stem (the first four bytes) followed by a 32-bit hash with the lowest bit set.
# Out-of-vocabulary words fall back to their stem, then to the unknown token `_OTHER`.
_STEM_MASK = -1 << 32
_OTHER, _EDGE = 0, 1

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# UTF-8 lead byte and byte length of symbols such as U+00A1, U+00AB, U+201C, U+2014 and U+2026.
_SYMBOL_BYTE_LENGTHS = {0xC2: 2, 0xE2: 3}


@dataclass(frozen=True)
class ClassModels:
    """Model parameters as sorted key arrays and value arrays with a column per `CLASSES` entry."""

    tokens: np.ndarray
    token_chances: np.ndarray
    rest_after: np.ndarray
    pairs: np.ndarray
    pair_chances: np.ndarray

    def chances(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Return P(current | previous) per class. Both arguments are indices into `tokens`."""
        probs = self.rest_after.take(previous, 0) * self.token_chances.take(current, 0)
        indices, found = _search_sorted_keys(
            self.pairs, previous * len(self.tokens) + current
        )
        probs[found] += self.pair_chances[indices[found]]
        return probs

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean token log-probability per class, including the end token."""
        ids, offsets = encode_words(texts)
        current = np.searchsorted(self.tokens, _OTHER)
        for lookup_ids in (ids & _STEM_MASK, ids):
            indices, found = _search_sorted_keys(self.tokens, lookup_ids)
            current = np.where(found, indices, current)
        log_probs = np.log(self.chances(np.roll(current, 1), current))
        return np.add.reduceat(log_probs, offsets[:-1]) / np.diff(offsets)[:, None]


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of each text's lowercased words plus an end token, and the text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    for lead_byte, length in _SYMBOL_BYTE_LENGTHS.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    words = Words.find(data, offsets, in_word)
    ids = (words.heads(4) << 32 | words.hashes() >> 32 | 1).view(np.int64)
    return np.insert(ids, words.bounds[1:], _EDGE), words.bounds + np.arange(
        len(offsets)
    )


def fit_class_models(examples: DataFrame, max_entries: int) -> ClassModels:
    """Fit both models on examples with a `text` column and a boolean `is_toxic` label.

    The models keep the most frequent discriminative bigrams, words and stems, up to `max_entries`
    of each.
    """
    trigrams = examples.mapInArrow(
        _extract_trigrams, "before long, previous long, word long, is_toxic boolean"
    )
    bigrams = materialize(
        trigrams.distinct()
        .groupBy("previous", "word")
        .agg(
            F.count_if("is_toxic").alias("toxic"),
            F.count_if(~F.col("is_toxic")).alias("ordinary"),
        )
    )
    continuation_counts = [F.count_if(F.col(name) > 0).alias(name) for name in CLASSES]
    words = materialize(
        bigrams.groupBy("word").agg(*continuation_counts, F.count("*").alias("shared"))
    )
    bigram_totals = bigrams.agg(*_sums(*CLASSES)).first()
    word_totals = words.agg(*_sums(*CLASSES, "shared")).first()

    top_bigrams = materialize(_top_discriminative(bigrams, bigram_totals, max_entries))
    vocabulary = F.broadcast(
        _top_discriminative(words, word_totals, max_entries)
        .select("word")
        .union(top_bigrams.select(F.explode(F.array("previous", "word"))))
    )
    stems = (
        words.join(vocabulary, "word", "left_anti")
        .groupBy(F.col("word").bitwiseAND(_STEM_MASK).alias("word"))
        .agg(*_sums(*CLASSES, "shared"))
    )
    tokens = words.join(vocabulary, "word", "left_semi")
    tokens = tokens.unionByName(_top_discriminative(stems, word_totals, max_entries))
    context_bigrams = bigrams.join(
        F.broadcast(top_bigrams.select("previous")), "previous", "left_semi"
    )
    models = _build_class_models(
        tokens.withColumn("telling", _is_discriminative(word_totals)).toArrow(),
        word_totals,
        top_bigrams.toArrow().sort_by(
            [("previous", "ascending"), ("word", "ascending")]
        ),
        context_bigrams.groupBy("previous").agg(*_sums(*CLASSES)).toArrow(),
    )
    release(bigrams, words, top_bigrams)
    return models


def _extract_trigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", MEGABYTE):
        ids, offsets = encode_words(batch["text"])
        previous = np.roll(ids, 1)
        yield pa.record_batch(
            {
                "before": np.where(previous == _EDGE, _EDGE, np.roll(ids, 2)),
                "previous": previous,
                "word": ids,
                "is_toxic": np.repeat(np.asarray(batch["is_toxic"]), np.diff(offsets)),
            }
        )


def _sums(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def _is_discriminative(totals: Row) -> Column:
    # The square root of a count has a standard deviation of about 0.5.
    toxic_lower_bound = F.greatest(F.sqrt("toxic") - _DEVIATIONS / 2, F.lit(0)) ** 2
    ordinary_upper_bound = (F.sqrt("ordinary") + _DEVIATIONS / 2) ** 2
    return (
        toxic_lower_bound * totals["ordinary"]
        > _LEAST_RATIO * ordinary_upper_bound * totals["toxic"]
    )


def _top_discriminative(counts: DataFrame, totals: Row, limit: int) -> DataFrame:
    return (
        counts.filter(_is_discriminative(totals))
        .orderBy(F.desc("toxic"), *counts.columns)
        .limit(limit)
    )


def _build_class_models(
    tokens: pa.Table, totals: Row, bigrams: pa.Table, context_totals: pa.Table
) -> ClassModels:
    """Convert the collected counts to probabilities and backoff weights."""
    ids = np.append(tokens["word"].to_numpy(), _OTHER)
    order = np.argsort(ids)
    ids = ids[order]

    shared_counts = tokens["shared"].to_numpy()
    shared_counts = (
        np.append(shared_counts, totals["shared"] - shared_counts.sum()) + 1
    )[order]
    class_mass = _discounted_counts(tokens) * tokens["telling"].to_numpy()[:, None]
    class_mass = np.vstack([class_mass, [0, 0]])[order] / [
        max(totals[name], 1) for name in CLASSES
    ]
    token_probs = class_mass + np.outer(
        shared_counts / shared_counts.sum(), 1 - class_mass.sum(axis=0)
    )

    denominators = np.ones_like(class_mass)
    denominators[np.searchsorted(ids, context_totals["previous"])] = np.maximum(
        _count_matrix(context_totals), 1
    )
    previous = np.searchsorted(ids, bigrams["previous"])
    bigram_probs = _discounted_counts(bigrams) / denominators[previous]
    backoff_weights = np.ones_like(class_mass)
    np.subtract.at(backoff_weights, previous, bigram_probs)
    bigram_keys = previous * len(ids) + np.searchsorted(ids, bigrams["word"])
    return ClassModels(ids, token_probs, backoff_weights, bigram_keys, bigram_probs)


def _count_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in CLASSES])


def _discounted_counts(table: pa.Table) -> np.ndarray:
    return np.maximum(_count_matrix(table) - DISCOUNT, 0)


def _search_sorted_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in the sorted `keys` and a mask of exact matches."""
    indices = np.searchsorted(keys, values)
    return indices, (indices < len(keys)) & (np.append(keys, 0)[indices] == values)
