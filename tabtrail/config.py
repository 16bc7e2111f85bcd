"""Run configuration: settings, storage locations, defaults and TOML overrides."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field

from tabtrail.errors import SettingError, require_setting

# Lower and upper tuning bounds for each forecaster hyperparameter.
DEFAULT_SEARCH_SPACE = {
    "hidden_size": (32, 256),
    "num_layers": (1, 3),
    "dropout": (0.0, 0.5),
    "learning_rate": (0.0001, 0.01),
    "batch_size": (16, 64),
    "classification_weight": (0.1, 1.0),
}


@dataclass(frozen=True)
class SegmentSettings:
    """Session clustering settings: candidate cluster counts, feature selection and search budget.

    A fit converges when every centroid is within ``tolerance`` of its cluster mean. Initial centroids come from
    ``seeding_rounds`` sampling rounds over all sessions. Silhouette scores are estimated within ``silhouette_error``.
    """

    min_clusters: int = 2
    max_clusters: int = 10
    starts: int = 10
    variance_kept: float = 0.95
    seed: int = 42
    exclude: tuple[str, ...] = ("hour", "day_of_week_num")
    tolerance: float = 0.02
    seeding_rounds: int = 3
    silhouette_error: float = 0.02

    def __post_init__(self) -> None:
        require_setting(
            not isinstance(self.exclude, str), "exclude must be a list of feature names"
        )
        object.__setattr__(self, "exclude", tuple(self.exclude))
        for name in ("tolerance", "seeding_rounds", "silhouette_error"):
            require_setting(getattr(self, name) > 0, f"{name} must be positive")
        require_setting(self.min_clusters >= 2, "min_clusters must be at least 2")
        require_setting(
            self.max_clusters >= self.min_clusters,
            "max_clusters must not be below min_clusters",
        )
        require_setting(self.starts >= 1, "starts must be at least 1")
        require_setting(
            0 < self.variance_kept < 1, "variance_kept must lie between 0 and 1"
        )


@dataclass(frozen=True)
class ForecastSettings:
    """Architecture and training settings for the next-session forecaster. All are independent of dataset size.

    Tasks train on blocks of about ``block_rows`` examples. Each step averages the weights of up to
    ``blocks_per_step`` blocks, and ``block_momentum`` is the fraction of each update carried into the next step.
    """

    architecture: str = "dense"
    hidden_size: int = 128
    num_layers: int = 2
    dropout: float = 0.2
    learning_rate: float = 0.001
    batch_size: int = 32
    classification_weight: float = 0.5
    epochs: int = 50
    patience: int = 10
    seed: int = 42
    block_rows: int = 1_024
    blocks_per_step: int = 4_096
    block_momentum: float = 0.6

    def __post_init__(self) -> None:
        require_setting(
            self.architecture in ("dense", "lstm"),
            "architecture must be 'dense' or 'lstm'",
        )
        require_setting(0 <= self.dropout < 1, "dropout must be at least 0 and below 1")
        require_setting(
            self.classification_weight >= 0,
            "classification_weight must not be negative",
        )
        require_setting(
            0 <= self.block_momentum < 1,
            "block_momentum must be at least 0 and below 1",
        )
        training_fields = (
            "learning_rate",
            "batch_size",
            "epochs",
            "patience",
            "block_rows",
            "blocks_per_step",
        )
        for name in ("hidden_size", "num_layers", *training_fields):
            require_setting(getattr(self, name) > 0, f"{name} must be positive")


@dataclass(frozen=True)
class TuningSettings:
    """Hyperparameter tuning budget and search space. ``trials_per_wave`` trials share each pass over the data."""

    trials: int = 15
    trials_per_wave: int = 10
    epochs: int = 25
    patience: int = 5
    timeout_seconds: float | None = None
    search_space: dict[str, tuple[float, float]] = field(
        default_factory=DEFAULT_SEARCH_SPACE.copy
    )

    def __post_init__(self) -> None:
        require_setting(bool(self.search_space), "the search space is empty")
        for name in ("trials", "trials_per_wave", "epochs", "patience"):
            require_setting(getattr(self, name) > 0, f"{name} must be positive")
        for name, (low, high) in self.search_space.items():
            require_setting(name in DEFAULT_SEARCH_SPACE, f"{name} cannot be tuned")
            require_setting(low <= high, f"the range of {name} is empty")


@dataclass(frozen=True)
class Settings:
    """All batch run settings. ``strict`` fails on invalid input instead of quarantining it."""

    tolerance_seconds: float = 5
    inactivity_minutes: float = 15
    window_length: int = 5
    train_percent: int = 80
    validation_percent: int = 10
    top_k: int = 5
    min_catalog_sessions: int = 3
    strict: bool = False
    multiline_logs: bool = False
    segments: SegmentSettings = field(default_factory=SegmentSettings)
    forecast: ForecastSettings = field(default_factory=ForecastSettings)
    tuning: TuningSettings = field(default_factory=TuningSettings)

    def __post_init__(self) -> None:
        for name in (
            "tolerance_seconds",
            "inactivity_minutes",
            "window_length",
            "top_k",
            "min_catalog_sessions",
        ):
            require_setting(getattr(self, name) > 0, f"{name} must be positive")


@dataclass(frozen=True)
class Locations:
    """The output directory for each layer, on any file system that Spark can write to."""

    raw: str
    silver: str
    gold: str
    models: str
    reports: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> Locations:
        """Build locations with one subdirectory of ``root`` per layer, unless overridden by keyword."""
        default_paths = {
            layer: f"{root.rstrip('/')}/{layer}"
            for layer in ("raw", "silver", "gold", "models", "reports")
        }
        return cls(**(default_paths | overrides))


@dataclass(frozen=True)
class RunConfig:
    """The input directory, output locations and settings for a run."""

    input_dir: str
    locations: Locations
    settings: Settings = field(default_factory=Settings)


def load_config(path: str) -> RunConfig:
    """Load a TOML config file. Omitted keys use their defaults; unknown keys are rejected."""
    try:
        with open(path, "rb") as file:
            raw_config = tomllib.load(file)
        input_dir = raw_config.pop("input_dir")
        locations = Locations.under(**raw_config.pop("locations"))
        settings = Settings(
            segments=SegmentSettings(**raw_config.pop("segments", {})),
            forecast=ForecastSettings(**raw_config.pop("forecast", {})),
            tuning=TuningSettings(**raw_config.pop("tuning", {})),
            **raw_config,
        )
    except KeyError as error:
        raise SettingError(f"{path} lacks the entry {error}") from error
    except (OSError, tomllib.TOMLDecodeError, TypeError) as error:
        raise SettingError(f"{path} is not a usable configuration: {error}") from error
    return RunConfig(input_dir, locations, settings)
