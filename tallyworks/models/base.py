"""Base classes and shared utilities for binary classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import TYPE_CHECKING, ClassVar, NamedTuple

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyworks.functions.sqltext import array_of, ident
from tallyworks.operators.blocks import map_blocks

if TYPE_CHECKING:
    from tallyworks.models.training import TrainingSet


class Learner(ABC):
    """A classification algorithm and its hyperparameters. Subclasses are frozen dataclasses."""

    # Whether multiple models can be fitted in the same number of data passes as a single model.
    shares_passes: ClassVar[bool] = False

    @classmethod
    @abstractmethod
    def fit_many(cls, data: TrainingSet, fits: Sequence[FitSpec]) -> list[Model]:
        """Fit one model per spec in ``fits``. Every spec's learner must be an instance of this class."""

    def with_settings(self, params: Mapping[str, float]) -> Learner:
        """Return a copy with updated hyperparameters.

        Integer hyperparameters are rounded, since they may arrive as doubles, e.g. from a table of tuning trials.
        """
        int_fields = {
            field.name for field in fields(self) if field.type in (int, "int")
        }
        return replace(
            self,
            **{
                name: round(value) if name in int_fields else value
                for name, value in params.items()
            },
        )

    def stand_in(self, width: int, classes: Sequence[int]) -> Model:
        """Return the fallback model used when there are no features or ``classes`` is missing a class."""
        return ConstantModel(width)


class FitSpec(NamedTuple):
    """Specification of a model fit: the learner, held-out fold, bootstrap sample and feature indices.

    ``held_out=0`` holds out no fold, ``bag=0`` disables bootstrapping, and ``columns=None`` uses all features
    selected by the training set.
    """

    learner: Learner
    held_out: int = 0
    bag: int = 0
    columns: tuple[int, ...] | None = None


class BlockModel(ABC):
    """A model backed by NumPy arrays that scores one block of rows at a time."""

    @abstractmethod
    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each row, or NaN if undefined. ``matrix`` must contain all features."""

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(matrix))


@dataclass(frozen=True)
class ConstantModel(BlockModel):
    """Fallback for when no model can be fitted to the training data.

    Every row is scored with ``chance``, the probability of class 1, or null if it is not set.
    """

    width: int
    chance: float = np.nan

    @property
    def importances(self) -> np.ndarray:
        return np.zeros(self.width)

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return np.full(len(matrix), self.chance)

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.log(self.probability(matrix)) - np.log1p(-self.chance)


@dataclass(frozen=True)
class VectorModel:
    """A fitted MLlib classifier with features column ``_vector`` and probability column ``_chances``."""

    transformer: Transformer
    columns: tuple[int, ...]

    @property
    def importances(self) -> np.ndarray:
        """Feature importances of a tree model: each feature's fraction of the total split gain."""
        return self.transformer.featureImportances.toArray()

    def with_score(self, df: DataFrame, score_col: str) -> DataFrame:
        scored = self.transformer.transform(with_vector(df, self.columns))
        return scored.withColumn(score_col, vector_to_array(col("_chances"))[1]).drop(
            "_vector", "_chances"
        )


Model = BlockModel | VectorModel


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def with_vector(df: DataFrame, feature_indices: Sequence[int]) -> DataFrame:
    """Add a ``_vector`` column containing the selected elements of ``features`` as an MLlib vector."""
    if tuple(feature_indices) == tuple(range(len(feature_indices))):
        features_sql = f"slice(features, 1, {len(feature_indices)})"
    else:
        features_sql = array_of(f"features[{i}]" for i in feature_indices)
    return df.withColumn("_vector", array_to_vector(expr(features_sql)))


def with_scores(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a class 1 probability column for each named model. ``df`` must have a ``features`` array column."""
    block_models = {
        name: model for name, model in models.items() if isinstance(model, BlockModel)
    }

    def score_block(matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [model.probability(matrix) for model in block_models.values()]
        )

    if block_models:
        score_exprs = [
            f"_scores[{index}] AS {ident(name)}"
            for index, name in enumerate(block_models)
        ]
        df = (
            df.withColumn("_scores", map_blocks(score_block, "features"))
            .selectExpr("*", *score_exprs)
            .drop("_scores")
        )
    for name, model in models.items():
        if name not in block_models:
            df = model.with_score(df, name)
    return df
