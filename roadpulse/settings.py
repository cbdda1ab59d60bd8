"""Configuration for ingestion, feature engineering and training. Durations are in seconds."""

from dataclasses import dataclass
from datetime import datetime, timedelta

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Mean speed thresholds in km/h: jammed at or below JAM_SPEED, free-flowing at or above FLOW_SPEED.
JAM_SPEED = 15
FLOW_SPEED = 30

# Speed classes are 10 km/h bins; the last bin covers 100 km/h and above.
CLASS_WIDTH = 10
N_CLASSES = 11

# Number of preceding minutes used as lag features for a forecast.
LAGS = 3

# Holdout accuracy must be strictly above this threshold for a model to be deployed.
MIN_ACCURACY = 0.4


@dataclass(frozen=True)
class WindowSpec:
    """Sliding window configuration for speed aggregation."""

    length: int = 20
    slide: int = 10

    def __post_init__(self):
        if self.slide < 1 or MINUTE % self.slide:
            raise ValueError(f"slide must divide a minute, got {self.slide} s")
        if self.length < self.slide or self.length % self.slide:
            raise ValueError(
                f"length must be a multiple of the slide, got {self.length} s"
            )


@dataclass(frozen=True)
class FrameSpec:
    """Training example layout: ``lags`` preceding steps as features and a speed class as label."""

    step: int = MINUTE
    lags: int = LAGS
    missing: float = -1.0
    class_width: int = CLASS_WIDTH
    n_classes: int = N_CLASSES

    def __post_init__(self):
        if min(self.step, self.lags, self.class_width, self.n_classes) < 1:
            raise ValueError("step, lags, class_width and n_classes must be positive")

    @property
    def reach(self) -> timedelta:
        """The interval from the start of the feature frame to its label."""
        return timedelta(seconds=self.step * self.lags)


@dataclass(frozen=True)
class FitSpec:
    """Logistic regression hyperparameters. The L2 term is ``penalty * ||weights||^2 / 2``."""

    fit_intercept: bool = False
    penalty: float = 0.0
    max_iterations: int = 100
    tolerance: float = 1e-6


@dataclass(frozen=True)
class TrainingSpec:
    """Training configuration: lookback, train/test split, accuracy gate and output location.

    If ``lookback`` is None, the full history is used. If ``model_folder`` is None, models are
    stored as rows in the warehouse.
    """

    lookback: int | None = HOUR
    train_percent: int = 60
    seed: int = 11
    chronological: bool = False
    min_accuracy: float = MIN_ACCURACY
    fit: FitSpec = FitSpec()
    frame: FrameSpec = FrameSpec()
    model_folder: str | None = None

    def first_cell(self, as_of: datetime) -> datetime | None:
        """Return the lookback start floored to a step boundary, or None if unbounded."""
        if self.lookback is None:
            return None
        step_offset = (int(as_of.timestamp()) - self.lookback) % self.frame.step
        return as_of - timedelta(seconds=self.lookback + step_offset)

    def first_label(self, as_of: datetime) -> datetime | None:
        """Return the first label time with a full frame in the lookback, or None if unbounded."""
        start_ts = self.first_cell(as_of)
        return start_ts and start_ts + self.frame.reach
