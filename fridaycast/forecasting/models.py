"""Plain Python models for :class:`fridaycast.forecasting.backtest.RefitForecaster`, also usable as templates."""

import numpy as np

from fridaycast.defaults import MOVING_AVERAGE_WEEKS


class HistoricalMean:
    """Predicts the mean of the full history."""

    def fit(self, history: np.ndarray) -> None:
        self.mean = history.sum() / len(history)

    def predict(self, steps: int = 1) -> np.ndarray:
        return np.full(steps, self.mean)


class LinearTrend:
    """Extrapolates a least-squares line fitted to the full history."""

    def fit(self, history: np.ndarray) -> None:
        if len(history) < 2:
            raise ValueError("a trend needs two values")
        steps = np.arange(len(history)) - (len(history) - 1) / 2
        self.level, self.slope = history.sum() / len(history), steps @ history / (
            steps @ steps
        )
        self.next_step = steps[-1] + 1

    def predict(self, steps: int = 1) -> np.ndarray:
        return self.level + self.slope * (self.next_step + np.arange(steps))


class GeometricMean:
    """Predicts the geometric mean of the last ``weeks`` values. Requires a full window of positive values."""

    def __init__(self, weeks: int = MOVING_AVERAGE_WEEKS):
        self.weeks = weeks

    def fit(self, history: np.ndarray) -> None:
        self.recent = history[-self.weeks :]
        if len(self.recent) < self.weeks or self.recent.min() <= 0:
            raise ValueError(f"a geometric mean needs {self.weeks} positive values")

    def predict(self, steps: int = 1) -> np.ndarray:
        return np.full(steps, np.exp(np.log(self.recent).sum() / self.weeks))
