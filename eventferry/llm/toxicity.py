"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from eventferry.llm import arrays
from eventferry.llm.arrays import EncodedWords
from eventferry.llm.batches import ID_COLUMNS, map_texts, pack_columns, unpack_columns
from eventferry.llm.labels import sample_labelled_texts
from eventferry.llm.toxic_features import FEATURES, distinct_terms, feature_matrix
from eventferry.sources.folders import materialize

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000
MAX_LEARNED_TERMS = 50_000
# One fold is held out for calibration, provided both splits have enough rows of each label.
FOLDS = 5
MIN_CALIBRATION_ROWS = 20
# Smaller leaves would overfit the label noise present in every sample.
MIN_LEAF_ROWS = 5
MIN_LEAF_SHARE = 0.005

_PRIOR_NEGATIVE_COUNT = 1.5
_NEAR_DUPLICATE_WINDOW = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and calibrated boosted trees. Scores are constant if there are no trees."""

    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "toxic",
        max_training_rows: int = MAX_TRAINING_ROWS,
        tree_count: int = 20,
        tree_depth: int = 3,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Fit on at most ``max_training_rows`` labelled documents, sampled by a hash of their ids.

        Null labels are dropped and rows are deduplicated by id. If there is only one class, the
        model scores every text as that label. If there are no labels, it scores every text as 0.
        """
        sample_df = sample_labelled_texts(
            docs, labels, label, max_training_rows, id_column=id_column, text=text
        )
        sample_df = _drop_near_duplicates(sample_df)
        lexicon, out_of_fold_lexicons = _learn_lexicons(sample_df)
        # Use out-of-fold lexicons to avoid target leakage, so training rows resemble unseen texts.
        fold_dfs = (
            _with_features(sample_df.filter(_fold_id() == fold), fold_lexicon)
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        # Sort deterministically so that the trees do not depend on the input partitioning.
        features_df = reduce(DataFrame.union, fold_dfs).orderBy("draw", "features")
        is_holdout = _fold_id() == 0
        features_df = materialize(features_df.limit(max_training_rows), "features")
        label_counts = (
            features_df.groupBy("label")
            .agg(count_if(is_holdout), count_if(~is_holdout))
            .collect()
        )
        if len(label_counts) < 2:
            return cls(lexicon, constant=label_counts[0].label if label_counts else 0.0)

        train_df = calibration_df = features_df.withColumn(
            "features", array_to_vector("features")
        )
        if all(
            min(split_counts) >= MIN_CALIBRATION_ROWS
            for _, *split_counts in label_counts
        ):
            train_df = train_df.filter(~is_holdout)
            calibration_df = calibration_df.filter(is_holdout)
        classifier = GBTClassifier(
            maxIter=tree_count,
            maxDepth=tree_depth,
            minInstancesPerNode=MIN_LEAF_ROWS,
            minWeightFractionPerNode=MIN_LEAF_SHARE,
            maxBins=128,
            seed=0,
        )
        trees = classifier.fit(train_df).setPredictionCol("")
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        )
        return cls(lexicon, trees, isotonic.fit(trees.transform(calibration_df)))

    def score(
        self,
        docs: DataFrame,
        *,
        threshold: float = THRESHOLD,
        text: str = "text",
        keep: Sequence[str] = ID_COLUMNS,
    ) -> DataFrame:
        """Return each row's ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

        Null and empty texts are scored with all-zero features. Scoring requires no shuffle.
        """
        predicted = (col("score") >= threshold).cast("int").alias("predicted")
        return unpack_columns(
            self._scored(pack_columns(docs, text, keep)), "score", predicted
        )

    def drop_toxic(
        self, docs: DataFrame, *, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored_df = self._scored(pack_columns(docs, text, docs.columns))
        return unpack_columns(scored_df.filter(col("score") < threshold))

    def _scored(self, df: DataFrame) -> DataFrame:
        if self.trees is None:
            return df.withColumn("score", lit(self.constant))
        features_df = _with_features(df, self.lexicon)
        vectors_df = features_df.withColumn("features", array_to_vector("features"))
        return self.calibration.transform(self.trees.transform(vectors_df))


def _fold_id() -> Column:
    return pmod("draw", lit(FOLDS))


def _with_features(df: DataFrame, lexicon: Mapping[str, float]) -> DataFrame:
    def extract_features(texts: pa.Array) -> dict:
        offsets = np.arange(len(texts) + 1) * len(FEATURES)
        return {
            "features": arrays.to_list_array(
                feature_matrix(texts, lexicon).ravel(), offsets
            )
        }

    return map_texts(df, extract_features, "features array<double>")


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop most exact and near duplicates, which would inflate the weights of all their words.

    At most one row is kept per id, which bounds the broadcast size. Only keys are shuffled, not
    texts.
    """

    def compute_minhash(texts: pa.Array) -> dict:
        words = EncodedWords.of(texts)
        min_hashes = arrays.reduce_rows(
            np.minimum, words.window_hashes(_NEAR_DUPLICATE_WINDOW), words.bounds
        )
        return {"text": texts, "family": min_hashes.view(np.int64)}

    hashed_df = map_texts(sample_df, compute_minhash, "text string, family bigint")
    key_columns = {"digest": xxhash64("text"), "key": monotonically_increasing_id()}
    hashed_df = materialize(hashed_df.withColumns(key_columns), "sample")
    first_per_id_df = hashed_df.groupBy("draw", "label").agg(
        F.min(struct(*key_columns, "family")).alias("first")
    )
    clusters_df = first_per_id_df.groupBy("first.family", "label").agg(
        min_by("first.key", "draw").alias("key")
    )
    retained_keys_df = materialize(clusters_df.select("key"), "families")
    return hashed_df.join(broadcast(retained_keys_df), "key").drop(*key_columns)


def _learn_lexicons(
    sample_df: DataFrame,
) -> tuple[dict[str, float], list[dict[str, float]]]:
    """Learn a lexicon from the full sample, plus an out-of-fold lexicon for each fold.

    A term's weight is the smoothed log odds that a text containing it is toxic. Only positive
    weights are kept. Texts that match a built-in lexicon are excluded, so that their toxicity is
    not attributed to their other words.
    """

    def extract_candidate_terms(texts: pa.Array) -> dict:
        has_lexicon_hit = feature_matrix(texts, {})[:, FEATURES.index("any_hits")] > 0
        return {"terms": distinct_terms(pc.if_else(has_lexicon_hit, "", texts))}

    terms_df = map_texts(sample_df, extract_candidate_terms, "terms array<string>")
    fold_label_index = (2 * _fold_id() + col("label")).alias("cell")
    counts_df = (
        terms_df.select(fold_label_index, explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            array(*(count_if(col("cell") == n) for n in range(2 * FOLDS))).alias(
                "texts"
            )
        )
    )
    clean_count, toxic_count = (
        sum(counts_df.texts[n] for n in range(label, 2 * FOLDS, 2)) for label in (0, 1)
    )
    odds = toxic_count / (clean_count + _PRIOR_NEGATIVE_COUNT)
    # Use a loose threshold so that candidate selection does not leak a fold's labels.
    candidates_df = counts_df.filter(
        (toxic_count > _PRIOR_NEGATIVE_COUNT) & (odds > 0.4) & (counts_df.term != "")
    )
    table = (
        candidates_df.orderBy(odds.desc(), "term").limit(MAX_LEARNED_TERMS).toArrow()
    )
    terms = table["term"].to_pylist()
    doc_counts = (
        table["texts"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS, 2)
    )

    def build_lexicon(counts: np.ndarray) -> dict[str, float]:
        ratios = counts[:, 1] / (counts[:, 0] + _PRIOR_NEGATIVE_COUNT)
        return {
            term: math.log(ratio) for term, ratio in zip(terms, ratios) if ratio > 1
        }

    return build_lexicon(doc_counts.sum(1)), [
        build_lexicon(doc_counts.sum(1) - doc_counts[:, fold]) for fold in range(FOLDS)
    ]
