"""Parameters for a claims reconciliation."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from quaybook.config import DEFAULT_FAMILY, DEFAULT_START, Config, ClaimFamily
from quaybook.errors import ConfigError


@dataclass(frozen=True)
class ClaimRules:
    """Scope filters for claims and notes, and the tolerance for matching their bill-of-lading (BL) dates."""

    start: date = DEFAULT_START
    tolerance_days: int = 3
    families: str | Sequence[str] = DEFAULT_FAMILY
    config: Config = field(default_factory=Config)

    def __post_init__(self):
        if self.tolerance_days < 0:
            raise ConfigError(
                f"tolerance_days must not be negative, but is {self.tolerance_days}"
            )
        self.config.family_names(self.families)

    @property
    def name(self) -> str:
        """The names of the selected claim families, joined by '+'."""
        return "+".join(self.config.family_names(self.families))

    @property
    def family(self) -> ClaimFamily:
        """The selected claim families merged into a single ``ClaimFamily``."""
        return self.config.family(self.families)

    @property
    def parameters(self) -> dict[str, object]:
        """The run parameters reported alongside the results."""
        return {
            "start": self.start,
            "tolerance_days": self.tolerance_days,
            "families": self.name,
        }
