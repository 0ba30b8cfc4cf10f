"""Training data and the interfaces that regressors implement.

A regressor fits one model (*member*) per fold in the same passes over the data: model k trains on the rows whose
``fold`` is not k, and scores the rows whose ``fold`` is k. A regular fit is the special case of a single model
with no holdout.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass, field
from threading import Lock
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from fridaycast.defaults import N_FOLDS, SEED
from fridaycast.operators.ranking import with_row_index
from fridaycast.stacking.encoding import Scaling

TRAIN_ONLY_FOLD = -1


@dataclass(frozen=True)
class TrainingSet:
    """Encoded ``rows`` with ``entry_id``, ``ticker``, ``actual``, ``fold`` and the arrays ``inputs`` and ``levels``."""

    rows: DataFrame
    scaling: Scaling
    members: int
    _prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls, train_df: DataFrame, scaling: Scaling, members: int = 1
    ) -> "TrainingSet":
        fold = col("fold") if members > 1 else lit(TRAIN_ONLY_FOLD)
        encoded_df = scaling.encode(train_df).select(
            "entry_id", "ticker", "actual", fold.alias("fold"), "inputs", "levels"
        )
        return cls(encoded_df, scaling, members)

    @property
    def width(self) -> int:
        return len(self.scaling.features)

    def shared(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Call ``factory`` once per ``key`` and cache the result for all regressors that use this training set."""
        lock, cached = self._prepared.setdefault(key, (Lock(), []))
        with lock:
            if not cached:
                cached.append(factory())
        return cached[0]


class Model(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` using the model for each row's ``fold``. It is null where ``inputs`` is null."""


class Regressor(Protocol):
    def fit(self, training_set: TrainingSet) -> Model: ...


@dataclass(frozen=True)
class Stack:
    """A fitted model and the scaling used to train it. ``model`` is None if there was no training data."""

    scaling: Scaling
    model: Model | None

    @classmethod
    def fit(cls, regressor: Regressor, train_df: DataFrame) -> "Stack":
        """Fit on complete rows with an actual. ``train_df`` is scanned many times, so it should be materialized."""
        scaling = Scaling.fit(train_df)
        return cls(
            scaling,
            (
                regressor.fit(TrainingSet.of(train_df, scaling))
                if scaling.n_rows
                else None
            ),
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null for rows with a missing feature."""
        encoded_df = self.scaling.encode(features_df).withColumn("fold", lit(0))
        if self.model is None:
            return features_df.withColumn("prediction", lit(None).cast("double"))
        return self.model.predict(encoded_df).drop("inputs", "levels", "fold")


def assign_folds(df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Shuffle rows by a hash of their id and assign folds round-robin, so fold sizes differ by at most one."""
    shuffled_df = with_row_index(
        df, xxhash64(lit(seed), "entry_id"), "entry_id", name="fold"
    )
    return shuffled_df.withColumn("fold", (col("fold") % n_folds).cast("int"))
