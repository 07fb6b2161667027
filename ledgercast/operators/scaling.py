"""Min-max scaling with ranges that are fitted once and reused on new data."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeScaler:
    """Min-max scaler storing each column's minimum and maximum; both are ``None`` if fitted on an empty DataFrame."""

    ranges: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "RangeScaler":
        bounds = df.selectExpr(
            *(f"array(min({name}), max({name}))" for name in columns)
        ).first()
        return cls({name: tuple(min_max) for name, min_max in zip(columns, bounds)})

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted range to [0, 1] without clipping. Constant columns are only shifted."""

        def scale_column(name: str, low: float | None, high: float | None):
            if low is None:
                return F.lit(None).cast("double")
            return (F.col(name) - low) / ((high - low) or 1.0)

        return df.withColumns(
            {name: scale_column(name, *bounds) for name, bounds in self.ranges.items()}
        )

    def to_json(self) -> str:
        return json.dumps(self.ranges)

    @classmethod
    def from_json(cls, json_str: str) -> "RangeScaler":
        return cls(
            {name: tuple(min_max) for name, min_max in json.loads(json_str).items()}
        )
