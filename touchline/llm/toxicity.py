"""Score texts for toxicity after undoing their disguises.

A toxic text is taken to be ordinary text with a few abusive words added. Those cues, which are
words and word stems, are learnt from labelled documents. A cue weighs the logarithm of how much
likelier it is in a toxic text than in a clean one of the same length, and a logistic curve turns
a text's weights into a probability. Harmless words, however many, weigh nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import GOLDEN_GAMMA, window_hashes, salt_with_owner
from touchline.llm.corpus import get_consistent_labels
from touchline.llm.counting import count_keys
from touchline.llm.deobfuscation import fit_character_model, deobfuscate_block
from touchline.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    sanitize_text,
    with_computed_columns,
)
from touchline.llm.texts import TextBlock
from touchline.reporting import log_metrics
from touchline.workspace import materialize_with_metrics

MAX_TRAINING_ROWS = 50_000
MAX_FEATURES = 20_000
TOXICITY_THRESHOLD = 0.7

_STEM_LENGTHS_BYTES = (4, 5, 7)
# The log odds against any one word or stem being abusive, and the least evidence worth keeping.
_SCEPTICISM, _MIN_EVIDENCE = 8.0, 3.3
# A cue that no clean example has is taken to be in this many of them.
_SMOOTHING_COUNT = 0.5
# A toxic example counts this much once more with only its surest cue, so that one insult can do.
_SINGLE_FEATURE_FACTOR = 0.1
# What the logistic curve's intercept and slope are without examples, and how firmly.
_PRIOR_CURVE = np.array([0.0, 0.5])
_PRIOR_PRECISION = np.array([0.05, 1.0])


class TrainingTotals(NamedTuple):
    """How many toxic examples there are, and the sums of the examples' distinct words."""

    toxic_texts: int
    toxic_words: int
    clean_words: int


class ToxicityModel(NamedTuple):
    """The character model, the `toxic` and `clean` examples with each cue, and the curve."""

    characters: np.ndarray
    cues: pd.DataFrame
    totals: TrainingTotals
    curve: np.ndarray = _PRIOR_CURVE


def _is_first_occurrence(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    return ~pd.Index(salt_with_owner(hashes, owners)).duplicated()


def _extract_features(restored: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word and stem, the number of its word, and the owner of each word.

    A word counts once per text. The hashes leave their lowest bit free.
    """
    block = TextBlock(restored)
    words = block.runs(block.is_alphanumeric())
    whole = block.hashes(words)
    distinct = np.flatnonzero(_is_first_occurrence(whole, words.owners))
    words = words.take(distinct)
    hashes = [whole[distinct] * GOLDEN_GAMMA]
    numbers = [np.arange(len(distinct))]
    for length in _STEM_LENGTHS_BYTES:
        numbers.append(np.flatnonzero(words.ends - words.starts >= length))
        long_enough = words.take(numbers[-1])
        hashes.append(
            block.hashes(long_enough._replace(ends=long_enough.starts + length))
        )
    return (
        np.concatenate(hashes).view(np.int64) & ~1,
        np.concatenate(numbers),
        words.owners,
    )


def _log_likelihood_ratio(toxic, clean, totals: TrainingTotals, log: Callable):
    """The log likelihood ratio against a feature being unrelated to the label.

    The counts are arrays or columns, and `log` the logarithm that suits them.
    """
    rate = (toxic + clean + 1e-9) / (totals.toxic_words + totals.clean_words)
    sides = (toxic, totals.toxic_words), (clean, totals.clean_words)
    return sum(count * log((count + 1e-9) / (rate * words)) for count, words in sides)


def _compute_text_weights(
    restored: pa.Array, model: ToxicityModel, labels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's combined weight, and that of its surest cue. A word weighs as its best cue.

    Examples pass their `labels`, and are weighed as if they had been left out of the counts.
    """
    hashes, words, owners = _extract_features(restored)
    places = model.cues.index.get_indexer(hashes)
    words, (toxic, clean) = (
        words[places >= 0],
        model.cues.to_numpy()[places[places >= 0]].T,
    )
    if labels is not None:
        toxic = toxic - labels[owners[words]]
        clean = clean - ~labels[owners[words]]
    texts, toxic_words, clean_words = model.totals
    length = np.bincount(owners, minlength=len(restored))[owners[words]]
    is_abusive = _sigmoid(
        _log_likelihood_ratio(toxic, clean, model.totals, np.log) - _SCEPTICISM
    )
    added = np.maximum(toxic - clean * toxic_words / clean_words, 0) / texts
    by_chance = (clean * length + _SMOOTHING_COUNT * toxic_words / texts) / clean_words

    by_word = np.zeros(len(owners))
    surest = np.zeros(len(restored))
    np.maximum.at(by_word, words, np.log1p(is_abusive * added / by_chance))
    np.maximum.at(surest, owners, by_word)
    # Adding squares keeps many doubtful cues in a long text from outweighing a few sure ones.
    return np.sqrt(np.bincount(owners, by_word**2, len(restored))), surest


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _prepare_training_examples(
    labelled: DataFrame, characters: np.ndarray
) -> tuple[DataFrame, TrainingTotals]:
    """The `restored` texts with their `label`. Of near copies one stays, or all words were cues."""

    def describe(texts: pa.Array):
        restored = deobfuscate_block(texts, characters)
        block = TextBlock(restored)
        words = block.runs(block.is_alphanumeric())
        hashes = block.hashes(words)
        starts, shingles = window_hashes(hashes, words.owners, range(5))
        family = block.hashes(block.texts())
        np.minimum.at(family, words.owners[starts], shingles)
        distinct = block.per_text(
            words.owners[_is_first_occurrence(hashes, words.owners)]
        )
        return restored, distinct, family.view(np.int64)

    schema = "restored string, words long, family long"
    families = with_computed_columns(
        labelled, sanitize_text(), describe, schema
    ).groupBy("family", "label")
    first = families.agg(F.min(F.struct("restored", "words")).alias("first"))
    label, words = F.col("label"), F.col("words")
    examples, figures = materialize_with_metrics(
        first.select(label, "first.*"),
        toxic_texts=F.count_if(label),
        toxic_words=F.sum(F.when(label, words)),
        clean_words=F.sum(F.when(~label, words)),
    )
    return examples, TrainingTotals(
        **{name: total or 1 for name, total in figures.items()}
    )


def _select_features(
    examples: DataFrame, totals: TrainingTotals, max_cues: int
) -> pd.DataFrame:
    """The features that toxic examples have most surely more often, with their counts."""

    def labelled_features(rows: pa.StructArray) -> np.ndarray:
        hashes, words, owners = _extract_features(rows.field("restored"))
        labels = rows.field("label").to_numpy(False)
        return (hashes | labels[owners[words]])[
            _is_first_occurrence(hashes, owners[words])
        ]

    key, count, toxic, clean = map(F.col, ("key", "count", "toxic", "clean"))
    in_toxic = count * key.bitwiseAND(1)
    features = (
        count_keys(examples, labelled_features)
        .groupBy(key.bitwiseAND(~1).alias("feature"))
        .agg(F.sum(in_toxic).alias("toxic"), F.sum(count - in_toxic).alias("clean"))
    )
    # A clean example has to meet the cues that there would be without it.
    others = F.greatest(clean - 1, F.lit(0))
    evidence = _log_likelihood_ratio(toxic, others, totals, F.ln)
    is_commoner = toxic / totals.toxic_words > others / totals.clean_words
    best = features.where(is_commoner & (evidence >= _MIN_EVIDENCE)).orderBy(
        -evidence, "feature"
    )
    return best.limit(max_cues).toArrow().to_pandas().set_index("feature")


def _fit_logistic_calibration(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """The intercept and slope of the labels' log odds by the texts' weights, by Newton's method."""

    def weigh(rows: pa.StructArray):
        return _compute_text_weights(
            rows.field("restored"), model, rows.field("label").to_numpy(False)
        )

    schema = "combined double, surest double"
    weighed = with_computed_columns(
        examples, F.struct("restored", "label"), weigh, schema
    )
    rows = weighed.select("combined", "surest", "label").toArrow().to_pandas()
    rows = rows.sort_values(list(rows)).assign(share=1.0)
    single = rows[rows["label"]].assign(
        combined=lambda r: r["surest"], share=_SINGLE_FEATURE_FACTOR
    )
    weights, _, labels, shares = pd.concat([rows, single]).to_numpy(float).T

    inputs = np.stack((np.ones(len(weights)), weights))
    curve = _PRIOR_CURVE
    for _ in range(50):
        chances = _sigmoid(curve @ inputs)
        pull = inputs @ (shares * (labels - chances)) - _PRIOR_PRECISION * (
            curve - _PRIOR_CURVE
        )
        bend = (inputs * shares * chances * (1 - chances)) @ inputs.T + np.diag(
            _PRIOR_PRECISION
        )
        step = np.linalg.solve(bend, pull)
        curve = curve + step / max(np.abs(step).max(), 1)
    return curve


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_cues: int = MAX_FEATURES,
) -> ToxicityModel:
    """Learn spelling from all texts, and up to `max_cues` cues from the `toxic` labels.

    The cues come from at most `max_training_rows` labelled documents, chosen by a hash of their
    ids. Null labels and those that contradict each other are left out. Without any label, every
    text scores 0.5.
    """
    characters = fit_character_model(docs)
    sample = bounded_sample(
        get_consistent_labels(labels, "toxic"), max_training_rows, "doc_id"
    )
    sample = broadcast_if_small(sample, max_training_rows)
    examples, totals = _prepare_training_examples(
        docs.select("doc_id", "text").join(sample, "doc_id"), characters
    )
    model = ToxicityModel(
        characters, _select_features(examples, totals, max_cues), totals
    )
    log_metrics("toxicity model", **totals._asdict(), cues=len(model.cues))
    return model._replace(curve=_fit_logistic_calibration(examples, model))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add every `text`'s `score` from 0 to 1, its `cue_weight` and `predicted`, without a shuffle.

    `predicted` is 1 from `threshold` up. Only the text counts, and all of it; a null or empty one
    scores like any other without cues. Repeated rows each get the same result, columns with these
    names are replaced, and an empty table gives an empty one.
    """

    def score(texts: pa.Array):
        weights, _ = _compute_text_weights(
            deobfuscate_block(texts, model.characters), model
        )
        return _sigmoid(model.curve[0] + model.curve[1] * weights), weights

    scored = with_computed_columns(
        docs, sanitize_text(), score, "score double, cue_weight double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
