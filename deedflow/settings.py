"""Pipeline configuration: input and output locations, and parsing options for the exports."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from pathlib import Path

import yaml

from deedflow.models.churn import OBSERVATION_MONTHS
from deedflow.operators.aliases import DEFAULT_ALIASES, Aliases
from deedflow.stages.ingest import STANDALONE_BYTES


@dataclass(frozen=True)
class IngestSettings:
    """Settings for raw zone ingestion. See ``stages.ingest.ingest_folders``."""

    local_dir: str | None = None
    remote_dir: str | None = None
    remote_enabled: bool = True
    only: Sequence[str] = ()
    standalone_bytes: int = STANDALONE_BYTES


@dataclass(frozen=True)
class MarketSettings:
    """Settings for the market stage. ``pages`` is the Parquet path of fetched pages; if unset, the stage is skipped."""

    pages: str | None = None
    enabled: bool = True


@dataclass(frozen=True)
class ModelSettings:
    """Settings for building marts from warehouse tables.

    ``all_tables`` uses every agent and deal table instead of one of each.
    ``order_column`` names an integer column that defines source order; tables without it
    fall back to file order. ``dayfirst`` parses ``09/03/2024`` as the 9th of March.
    """

    agents_table: str | None = None
    deals_table: str | None = None
    all_tables: bool = False
    aliases: Aliases = field(default_factory=lambda: DEFAULT_ALIASES)
    order_column: str | None = None
    dayfirst: bool = False
    observation_months: int = OBSERVATION_MONTHS

    @property
    def rules(self) -> dict:
        """Export parsing options, as keyword arguments shared by the batch, incremental and streaming jobs."""
        return {"aliases": self.aliases, "dayfirst": self.dayfirst}


@dataclass(frozen=True)
class Settings:
    """Top-level pipeline settings. All output is written under ``output_dir``."""

    output_dir: str
    ingest: IngestSettings = IngestSettings()
    market: MarketSettings = MarketSettings()
    model: ModelSettings = field(default_factory=ModelSettings)

    @classmethod
    def from_yaml(cls, path: str) -> "Settings":
        """Load a YAML file structured like ``settings.example.yml``. Its aliases override the defaults per field."""
        config = yaml.safe_load(Path(path).read_text(encoding="utf-8-sig"))
        model_config = config.pop("model", None) or {}
        model_config["aliases"] = {
            **DEFAULT_ALIASES,
            **(model_config.get("aliases") or {}),
        }
        return cls(
            ingest=IngestSettings(**config.pop("ingest", None) or {}),
            market=MarketSettings(**config.pop("market", None) or {}),
            model=ModelSettings(**model_config),
            **config,
        )
