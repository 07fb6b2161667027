"""Build the features, labels and train/test split for all models in a run from the panel."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.countries import by_country
from ledgercast.ml.inputs import (
    InputLayout,
    replace_infinite_values,
    required_measures,
    with_model_inputs,
)
from ledgercast.ml.settings import Group, ModelSlot, TrainingSettings
from ledgercast.operators.bounded import MAX_COUNTRIES, collect_bounded
from ledgercast.operators.indicators import (
    CodeLists,
    fit_country_encodings,
    fit_encoding,
)
from ledgercast.operators.panel import is_before_cutoff
from ledgercast.operators.series import with_lead_values
from ledgercast.operators.splitting import is_test_row, with_split_hash
from ledgercast.schema import HORIZONS, PANEL_KEY
from ledgercast.sources.identity import fingerprint_dataframe, compute_digest
from ledgercast.sources.storage import materialize_as_parquet
from ledgercast.sources.tables import create_local_dataframe

ROWS_PER_SHARD = 65_536
MIN_SHARDS = 2


class GroupSize(NamedTuple):
    """The number of labelled rows in a group, and how many of them are held out for testing."""

    n_rows: int
    n_test: int

    @property
    def n_train(self) -> int:
        return self.n_rows - self.n_test

    @property
    def n_shards(self) -> int:
        """The number of shards used for aggregation. Rows are assigned to shards by their ``draw`` hash."""
        return max(MIN_SHARDS, math.ceil(self.n_rows / ROWS_PER_SHARD))


@dataclass(frozen=True)
class TrainingSet:
    """Training data for all models in a run.

    ``rows`` is a materialized table with the panel key, ``owner``, ``draw``, ``inputs`` and ``outcomes``.
    ``owner`` is the country whose models the row trains, or null for global models. ``outcomes`` has one struct per
    labelled horizon: the ``horizon``, the targets' ``labels``, and ``is_drawn`` (sampled for the test set).
    """

    settings: TrainingSettings
    layouts: dict[str | None, InputLayout]
    sizes: dict[Group, GroupSize]
    rows: DataFrame

    @property
    def slots(self) -> list[ModelSlot]:
        """The model slots that can be trained. Horizons without labelled rows are excluded."""
        return [
            group.slot(target)
            for group in self.sizes
            for target in self.settings.targets
        ]

    @property
    def group_numbers(self) -> dict[Group, int]:
        return {group: group_no for group_no, group in enumerate(self.sizes)}

    def examples(self) -> DataFrame:
        """Explode ``rows`` to one row per outcome and add ``group_no``, ``shard`` and ``is_test``."""
        group_rows = [
            (*group, i, size.n_shards, size.n_test)
            for i, (group, size) in enumerate(self.sizes.items())
        ]
        schema = "group_owner string, group_horizon int, group_no int, n_shards int, n_test bigint"
        groups_df = F.broadcast(
            create_local_dataframe(self.rows.sparkSession, group_rows, schema)
        )
        join_condition = F.expr("owner <=> group_owner AND horizon = group_horizon")
        base_columns = [name for name in self.rows.columns if name != "outcomes"]
        return (
            self.rows.select(*base_columns, F.inline("outcomes"))
            .join(groups_df, join_condition)
            .withColumns(
                {
                    "shard": F.expr("int(pmod(draw, n_shards))"),
                    "is_test": F.expr("is_drawn AND n_test > 0"),
                }
            )
            .select(*base_columns, "horizon", "labels", "group_no", "shard", "is_test")
        )

    def identity(self) -> str:
        """Return a digest of the settings, layouts and rows, with values rounded to single precision."""
        labels_sql = (
            "transform(outcomes, each -> CAST(each.labels AS ARRAY<FLOAT>)) AS labels"
        )
        rounded_df = self.rows.selectExpr(
            *PANEL_KEY, "CAST(inputs AS ARRAY<FLOAT>) AS inputs", labels_sql
        )
        return compute_digest(
            fingerprint_dataframe(rounded_df), self.layouts, self.settings
        )


def build_training_set(
    panel_df: DataFrame, code_lists: CodeLists, settings: TrainingSettings
) -> TrainingSet:
    """Build and materialize the training rows once for all targets, horizons and model families."""
    panel_df = replace_infinite_values(
        panel_df.selectExpr(
            *PANEL_KEY, *map(_round_float_noise, required_measures(settings.targets))
        )
    )
    if settings.per_country:
        encodings = fit_country_encodings(panel_df, code_lists)
    else:
        encodings = {None: fit_encoding(panel_df, code_lists.named(settings.code_list))}
    layouts = {
        country: InputLayout(encoding) for country, encoding in encodings.items()
    }
    training_df = materialize_as_parquet(
        _build_training_rows(panel_df, layouts, settings), "training-rows"
    )

    outcomes_df = training_df.select("owner", F.inline("outcomes"))
    counts_df = outcomes_df.groupBy("owner", "horizon").agg(
        F.count("*"), F.count_if("is_drawn")
    )
    counts = sorted(
        collect_bounded(
            counts_df, MAX_COUNTRIES * len(HORIZONS), "countries and horizons"
        )
    )
    # Skip the holdout for any group where it would leave no training rows.
    sizes = {
        Group(country, horizon): GroupSize(n, n_test if n_test < n else 0)
        for country, horizon, n, n_test in counts
    }
    return TrainingSet(settings, layouts, sizes, training_df)


def _round_float_noise(measure: str) -> str:
    """Return SQL that rounds a measure to six decimals if that only removes floating-point error.

    The low-order bits of a sum depend on summation order, and nearly collinear features would amplify the difference.
    """
    rounded_sql = f"rint({measure} * 1e6) / 1e6"
    return f"if(abs({measure} - {rounded_sql}) < 1e-10 + 1e-14 * abs({measure}), {rounded_sql} + 0, {measure}) AS {measure}"


def _build_training_rows(
    panel_df: DataFrame,
    layouts: dict[str | None, InputLayout],
    settings: TrainingSettings,
) -> DataFrame:
    """Build features and labels. The training cutoff is applied after the windows, so labels can fall beyond it."""
    horizons = settings.horizons
    labelled_df = with_model_inputs(
        with_lead_values(panel_df, settings.targets, horizons)
    )
    eligible_df = labelled_df.filter(is_before_cutoff(settings.run_date)).filter(
        f"ahead_{min(horizons)} IS NOT NULL"
    )

    def build_outcome(horizon: int) -> Column:
        is_test = is_test_row(horizon, settings.test_share).alias("is_drawn")
        return F.struct(
            F.lit(horizon).alias("horizon"),
            F.col(f"ahead_{horizon}").alias("labels"),
            is_test,
        )

    return with_split_hash(eligible_df, settings.seed).select(
        *PANEL_KEY,
        F.expr("country" if settings.per_country else "string(NULL)").alias("owner"),
        "draw",
        _by_owner(layouts, InputLayout.vector).cast("array<double>").alias("inputs"),
        F.filter(
            F.array(*map(build_outcome, horizons)), lambda x: x.labels.isNotNull()
        ).alias("outcomes"),
    )


def _by_owner[T](
    choices: dict[str | None, T], build_column: Callable[[T], Column]
) -> Column:
    return (
        build_column(choices[None])
        if None in choices
        else by_country(choices, build_column)
    )
