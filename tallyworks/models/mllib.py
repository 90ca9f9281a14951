"""Learners for MLlib's random forest, gradient-boosted tree and multilayer perceptron classifiers."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from statistics import fmean

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from tallyworks.models.base import (
    ConstantModel,
    FitSpec,
    Learner,
    VectorModel,
    with_vector,
)
from tallyworks.models.perceptron import (
    BATCH_ROWS,
    Perceptron,
    Training,
    fit_perceptrons,
)
from tallyworks.models.training import TrainingSet
from tallyworks.runtime import run_concurrently

# Declaring the number of classes saves MLlib a pass over the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _VectorLearner(Learner):
    @abstractmethod
    def estimator(self, width: int) -> Estimator:
        """Build the MLlib estimator for ``width`` input features."""

    @classmethod
    def fit_many(cls, data: TrainingSet, fits: Sequence[FitSpec]) -> list[VectorModel]:
        return run_concurrently(
            data.frame.sparkSession, *[partial(_fit_one, data, fit) for fit in fits]
        )

    def stand_in(self, width: int, classes: Sequence[int]) -> ConstantModel:
        return ConstantModel(width, fmean(classes or (0, 1)))


def weighted_vectors(data: TrainingSet, fit: FitSpec) -> DataFrame:
    """Return the rows with a positive ``weight`` for ``fit``, with the selected features in ``_vector``."""
    weighted_df = data.vectors(fit).select(
        data.key, "_vector", "label", data.weight(fit).alias("weight")
    )
    return weighted_df.filter("weight > 0").withMetadata(
        "label", _BINARY_LABEL_METADATA
    )


def _fit_one(data: TrainingSet, fit: FitSpec) -> VectorModel:
    estimator = (
        fit.learner.estimator(len(data.columns(fit)))
        .setFeaturesCol("_vector")
        .setWeightCol("weight")
    )
    train_df = weighted_vectors(data, fit)
    with data.turns:
        model = (
            estimator.fit(train_df)
            .setProbabilityCol("_chances")
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
    return VectorModel(model, data.columns(fit))


@dataclass(frozen=True)
class RandomForestLearner(_VectorLearner):
    """Random forest learner.

    A split requires at least ``least_split_size // 2`` rows in each child node and an information gain of
    at least ``least_gain``.
    """

    trees: int = 40
    depth: int = 6
    least_split_size: int = 20
    least_gain: float = 0.0
    seed: int = 13

    def estimator(self, width: int) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=max(self.least_split_size // 2, 1),
            minInfoGain=self.least_gain,
            seed=self.seed,
        )


@dataclass(frozen=True)
class GradientBoostingLearner(_VectorLearner):
    """Gradient-boosted tree learner with learning rate ``rate`` and minimum information gain ``split_penalty``."""

    rounds: int = 12
    depth: int = 3
    rate: float = 0.4
    split_penalty: float = 0.0
    seed: int = 17

    def estimator(self, width: int) -> Estimator:
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.rate,
            minInfoGain=self.split_penalty,
            minInstancesPerNode=10,
            checkpointInterval=25,
            seed=self.seed,
        )


@dataclass(frozen=True)
class PerceptronLearner(_VectorLearner):
    """Multilayer perceptron learner with one sigmoid hidden layer.

    MLlib initializes the weights and ``fit_perceptrons`` trains them. There is no weight decay, so
    ``iterations`` is kept low to regularize the model.
    """

    hidden_units: int = 8
    iterations: int = 25
    seed: int = 23

    def estimator(self, width: int) -> Estimator:
        """Build the MLlib estimator that learns the same model when rows are replicated by their sample weights."""
        return MultilayerPerceptronClassifier(
            layers=[width, self.hidden_units, 2],
            maxIter=self.iterations,
            blockSize=BATCH_ROWS,
            seed=self.seed,
        )

    @classmethod
    def fit_many(cls, data: TrainingSet, fits: Sequence[FitSpec]) -> list[Perceptron]:
        get_initial_weights = cache(partial(_initial_weights, data.frame.sparkSession))
        training_specs = []
        for fit in fits:
            learner, columns = fit.learner, data.columns(fit)
            initial_model = Perceptron(
                columns,
                learner.hidden_units,
                get_initial_weights(learner, len(columns)),
            )
            training_specs.append(
                Training(initial_model, data.slot(fit), learner.iterations)
            )
        return fit_perceptrons(data, training_specs)


def _initial_weights(
    spark: SparkSession, learner: PerceptronLearner, width: int
) -> np.ndarray:
    """Return MLlib's initial weights by fitting with zero iterations.

    The weights depend only on the seed and layer sizes, so a single dummy row is enough.
    """
    dummy_df = spark.range(1, numPartitions=1).selectExpr(
        f"array_repeat(0D, {width}) AS features", "0 AS label"
    )
    estimator = learner.estimator(width).setFeaturesCol("_vector").setMaxIter(0)
    return estimator.fit(with_vector(dummy_df, range(width))).weights.toArray()
