"""Study configuration: design parameters and input and output locations."""

from __future__ import annotations

import re
import tomllib
from dataclasses import dataclass, field
from datetime import date

MODES = ("predefined", "discovery")
STUDY_FOLDER_SUFFIX = "_study"
# Cancer types that have a column in the case list.
CANCER_TYPES = ("pancreas", "liver", "lung", "colorectal", "stomach")


@dataclass(frozen=True)
class StudyDesign:
    """The parameters that determine a study's output rows.

    In `predefined` mode the cases come from a supplied list. In `discovery` mode they are the
    patients with a registry diagnosis of `cancer_type` on or after `start_date`.

    With `trust_hospital_unknown`, a hospital-recorded `Unknown` ethnicity takes precedence over an observation.
    With `bounds_from_training`, outlier bounds are computed from the training split only.
    """

    cancer_type: str = "pancreas"
    mode: str = "predefined"
    start_date: date = date(2011, 1, 1)
    controls_per_case: int = 5
    yob_window: int = 3
    seed: int = 42
    lookback_years: int = 5
    control_lag_years: int = 1
    shard_size: int = 1000
    trust_hospital_unknown: bool = False
    outlier_deviations: float = 3.0
    bounds_from_training: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w[\w -]*", self.cancer_type):
            raise ValueError(
                f"cancer_type names a folder and must be plain text, not {self.cancer_type!r}"
            )
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if not isinstance(self.start_date, date):
            raise ValueError(f"start_date must be a date, not {self.start_date!r}")
        for name in (
            "controls_per_case",
            "lookback_years",
            "shard_size",
            "outlier_deviations",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name in ("yob_window", "control_lag_years"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def uses_case_list(self) -> bool:
        return self.mode == "predefined"

    @property
    def folder_name(self) -> str:
        return self.cancer_type + STUDY_FOLDER_SUFFIX


@dataclass(frozen=True)
class StudySettings:
    """A study design and its folders, which may be any paths or URIs that Spark can access.

    Studies with the same `output_dir` share its subject log, so their cohorts never overlap.
    Without `keep_intermediates` the shards are built directly from the observations, and the
    extracted and sorted events are not stored. `raw_folders` maps each kind of raw file to its
    folder, for the jobs that ingest a raw delivery.
    """

    data_dir: str
    output_dir: str
    design: StudyDesign = field(default_factory=StudyDesign)
    keep_intermediates: bool = True
    raw_folders: dict[str, str] = field(default_factory=dict)

    @property
    def study_dir(self) -> str:
        return f"{self.output_dir}/{self.design.folder_name}"

    @property
    def reports_dir(self) -> str:
        """The output folder for reports from jobs that only read the study."""
        return f"{self.output_dir}/reports/{self.design.cancer_type}"

    @classmethod
    def from_toml(cls, path: str) -> StudySettings:
        """Load settings from a TOML file with the folders as top-level keys and a `[design]` table."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        return cls(design=StudyDesign(**config.pop("design", {})), **config)
