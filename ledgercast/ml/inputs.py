"""Model input features: quantities, costs, year-ago ratios and indicator variables."""

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.indicators import DUMMY_COLUMNS, Encoding, with_dummies
from ledgercast.operators.panel import RUN_DATE, is_before_cutoff
from ledgercast.operators.series import (
    unpivot_target_labels,
    with_lead_values,
    with_year_ago_ratios,
)
from ledgercast.schema import (
    COSTS,
    LABEL_COLUMNS,
    MEASURES,
    NUMERIC_INPUTS,
    PANEL_KEY,
    QUANTITIES,
    RATIOS,
    TARGETS,
    TREND_MEASURES,
)
from ledgercast.sources.storage import checkpoint_to_shared_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InputLayout:
    """The feature order of a model: numeric columns followed by indicators."""

    encoding: Encoding
    numeric: tuple[str, ...] = NUMERIC_INPUTS

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numeric, *self.encoding.indicators)

    def vector(self) -> Column:
        """Assemble the features of a ``with_model_inputs`` row into an array of doubles."""
        return F.concat(
            F.expr(f"array({', '.join(self.numeric)})"), self.encoding.indicator_array()
        )

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric} | asdict(self.encoding))

    @classmethod
    def from_json(cls, text: str) -> "InputLayout":
        fields = {name: tuple(values) for name, values in json.loads(text).items()}
        return cls(numeric=fields.pop("numeric"), encoding=Encoding(**fields))


def required_measures(targets: Sequence[str] = TARGETS) -> list[str]:
    """Return the panel measures needed to build the features and the labels for ``targets``."""
    required = {*QUANTITIES, *COSTS, *TREND_MEASURES, *targets}
    return [name for name in MEASURES if name in required]


def replace_infinite_values(panel: DataFrame) -> DataFrame:
    """Replace infinite sums with 0, the same as missing ones, before any training or scoring.

    A single infinite value would corrupt every model. Also checkpoints the panel and logs the affected row count.
    """
    panel = checkpoint_to_shared_dir(panel)
    is_finite = {
        name: f"abs({name}) < double('Infinity')"
        for name in panel.columns
        if name in MEASURES
    }
    if n_rows := panel.filter(f"NOT ({' AND '.join(is_finite.values())})").count():
        log.warning("%d panel rows have infinite sums, which count as 0", n_rows)
        return panel.withColumns(
            {
                name: F.expr(f"if({condition}, {name}, 0D)")
                for name, condition in is_finite.items()
            }
        )
    return panel


def with_model_inputs(panel: DataFrame) -> DataFrame:
    """Add the year-ago ratios to the panel, filling undefined ratios with 0."""
    return with_year_ago_ratios(panel).fillna(0.0, list(RATIOS))


def build_feature_table(
    panel: DataFrame,
    encoding: Encoding,
    targets: Sequence[str] = TARGETS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build a table with one row per training row and target, holding its features and twelve labels.

    The training cutoff is applied last so that labels can come from months after it.
    """
    features_df = with_dummies(
        with_model_inputs(with_lead_values(panel, targets)), encoding
    )
    feature_columns = [*NUMERIC_INPUTS, *DUMMY_COLUMNS]
    labelled_df = unpivot_target_labels(
        features_df, targets, [*PANEL_KEY, *feature_columns]
    ).filter(is_before_cutoff(run_date))
    return labelled_df.selectExpr(
        *PANEL_KEY, "target_name", *feature_columns, *LABEL_COLUMNS
    )


def as_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def split_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by an integer column and yield ``(value, slice)`` pairs."""
    for batch in batches:
        sorted_batch = sort_batch(batch, column)
        values = sorted_batch[column].to_numpy()
        (starts,) = np.diff(values, prepend=values[:1] - 1).nonzero()
        yield from zip(
            values[starts].tolist(),
            map(sorted_batch.slice, starts, np.diff(starts, append=len(values))),
        )


def sort_batch(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    """Stable-sort the batch by a non-null column. An already sorted batch is returned without copying."""
    values = batch[column].to_numpy(zero_copy_only=False)
    return batch.sort_by(column) if (values[1:] < values[:-1]).any() else batch
