"""Training run configuration."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from ledgercast.functions.countries import country_slug
from ledgercast.operators.indicators import DEFAULT_CODE_LIST
from ledgercast.operators.panel import RUN_DATE
from ledgercast.operators.splitting import SEED, TEST_FRACTION
from ledgercast.schema import HORIZONS, MEASURES, MODEL_FAMILIES, TARGETS


class ModelSlot(NamedTuple):
    """The key that identifies a model within a family. ``country`` is ``None`` for a global model."""

    country: str | None
    target: str
    horizon: int

    @property
    def group(self) -> "Group":
        return Group(self.country, self.horizon)


class Group(NamedTuple):
    """The slots that share the same rows and train/test split: all targets for one country and horizon."""

    country: str | None
    horizon: int

    def slot(self, target: str) -> ModelSlot:
        return ModelSlot(self.country, target, self.horizon)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training one model per family, target and horizon, and per country if ``per_country`` is set.

    ``tag`` is included in model names so that a run for one market doesn't overwrite other models.
    ``range_scaled`` min-max scales the linear models' features to [0, 1], which makes their weights comparable.
    """

    targets: tuple[str, ...] = TARGETS
    families: tuple[str, ...] = MODEL_FAMILIES
    horizons: tuple[int, ...] = HORIZONS
    run_date: date = RUN_DATE
    code_list: str = DEFAULT_CODE_LIST
    per_country: bool = False
    range_scaled: bool = False
    tag: str = ""
    test_share: float = TEST_FRACTION
    seed: int = SEED

    def __post_init__(self):
        for selected, allowed in (
            (self.targets, MEASURES),
            (self.families, MODEL_FAMILIES),
            (self.horizons, HORIZONS),
        ):
            if not selected or len(set(selected) & set(allowed)) != len(selected):
                raise ValueError(f"{selected} must be distinct values out of {allowed}")

    def model_name(self, family: str, slot: ModelSlot) -> str:
        country = "" if slot.country is None else country_slug(slot.country)
        return "_".join(
            filter(
                None,
                (
                    "model",
                    self.tag,
                    country,
                    family,
                    slot.target,
                    f"{slot.horizon}_month",
                ),
            )
        )


def _measures_between(first: str, last: str) -> tuple[str, ...]:
    return MEASURES[MEASURES.index(first) : MEASURES.index(last) + 1]


_PROFIT_MEASURES = ("gross_profit", "operating_income")
STANDARD_MODELS = TrainingSettings()
US_COST_MODELS = TrainingSettings(
    targets=(
        *_measures_between("utilities", "cos_other"),
        "freight_usd",
        *_PROFIT_MEASURES,
    )
)
BRAZIL_MODELS = TrainingSettings(
    targets=(
        *_measures_between("sales_qty_total_mt", "freight_usd"),
        *_PROFIT_MEASURES,
    ),
    code_list="brazil",
    tag="brazil",
)
