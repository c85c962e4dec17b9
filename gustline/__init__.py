"""Ingest, clean, summarise and monitor the hourly telemetry of a wind fleet on Apache Spark."""

from gustline.plans.gold import flag_anomalies, publish_gold, summarise
from gustline.plans.job import TaskFailed, run_job
from gustline.plans.preview import Preview, preview
from gustline.plans.silver import Cleaned, clean, gaps_of, publish_silver, read_silver
from gustline.session import build_session, configure
from gustline.settings import Settings
from gustline.sources.dataset import Dataset
from gustline.sources.fleet import Fleet
from gustline.sources.warehouse import Warehouse

__all__ = [
    "Cleaned",
    "Dataset",
    "Fleet",
    "Preview",
    "Settings",
    "TaskFailed",
    "Warehouse",
    "build_session",
    "clean",
    "configure",
    "flag_anomalies",
    "gaps_of",
    "preview",
    "publish_gold",
    "publish_silver",
    "read_silver",
    "run_job",
    "summarise",
]
