"""Settings shared by all jobs in a pipeline run."""

from dataclasses import dataclass, field
from uuid import uuid4


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Parameters of a pipeline run.

    Attributes:
        run_id: Identifier added to the rows that the run writes. Defaults to a random UUID.
        turbines_per_file: Number of consecutive turbine ids that share a source file.
        waived_rules: Codes of the validation rules to skip.
        window_hours: Length of the reporting windows, which are aligned to the Unix epoch.
        sigma: Anomaly threshold, in standard deviations from a turbine's peers.
        files_per_load: Maximum number of landing files ingested per commit.
    """

    run_id: str = field(default_factory=lambda: uuid4().hex)
    turbines_per_file: int = 5
    waived_rules: tuple[str, ...] = ()
    window_hours: int = 24
    sigma: float = 2.0
    files_per_load: int = 50_000

    def __post_init__(self) -> None:
        for name in ("turbines_per_file", "window_hours", "files_per_load"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if not self.sigma >= 0:
            raise ValueError(f"sigma must not be negative, not {self.sigma}")
        if not self.run_id:
            raise ValueError("run_id must not be empty")


# One-off queries start from empty tables, so each is a first run with the default parameters.
FIRST_RUN_SETTINGS = Settings(run_id="run-1")
