"""Gradient boosting residuals, materialised as a table with one row per training row and horizon."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.ml.binning import MAX_BINS, bin_fields, bin_matrix
from ledgercast.ml.blocks import BLOCK_COLUMNS, packed, unpacked
from ledgercast.ml.inputs import split_batches_by
from ledgercast.ml.settings import Group
from ledgercast.ml.training_set import ROWS_PER_SHARD, GroupSize, TrainingSet
from ledgercast.ml.trees import Forest
from ledgercast.session import clone_session
from ledgercast.sources.storage import RollingTable
from ledgercast.sources.tables import create_local_dataframe

# The table is rewritten after this many trees. Between checkpoints, tasks subtract the pending trees on read.
TREES_PER_CHECKPOINT = 16
# A task emits one histogram per model regardless of how many batches it reads, so larger tasks shuffle less.
_SHARDS_PER_TASK = 8
# Small blocks stay in the CPU cache while Spark copies them. Tasks process several blocks as one batch.
_BLOCKS_PER_SHARD = 4
# Repartition once the cost of the active models drops below this fraction of the cost at the last partitioning.
_REPARTITION_THRESHOLD = 0.9
# Low-discrepancy sequence: any run of consecutive multiples of the golden ratio, modulo 1, covers [0, 1) evenly.
_UNIFORM_SPREAD_SQL = "monotonically_increasing_id() % 1000003 * 0.6180339887D % 1"
# The table is scanned hundreds of times with the same simple plan. Each pass must free its shuffle files immediately.
_PASS_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(2 * ROWS_PER_SHARD),
    # Limit batches by row count only. With any lower byte limit, Spark recomputes the batch size after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "parquet.enable.dictionary": "false",
}
# The Parquet defaults are tuned for small values and would buffer thousands of blocks in memory.
_BLOCK_WRITE_SETTINGS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "spark.sql.parquet.compression.codec": "uncompressed",
}
_BLOCK_READ_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(2 * _BLOCKS_PER_SHARD),
    "spark.sql.parquet.enableVectorizedReader": "false",
    # Read one file per task. Splitting files would add empty tasks, and coalescing them would leave cores idle.
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}
_FIXED_COLUMNS = ("first_model", "is_test", "inputs")


class Residuals:
    """The residuals of every target in the given groups. Models are indexed from 0, group by group.

    ``rows`` has ``first_model``, ``is_test``, the binned ``inputs``, and one residual per target, initialised to the
    label minus its training mean (``means``). Each model's residuals are quantised to multiples of its unit, a power
    of two far below the label magnitude. This makes their sums exact, so tree splits don't depend on partitioning.

    ``rows`` is the initial table. Training passes read ``blocks``, which replaces it on first access.
    """

    def __init__(self, data: TrainingSet, groups: Sequence[Group], depth: int):
        spark = data.rows.sparkSession
        sizes = [data.sizes[group] for group in groups]
        group_numbers = list(map(data.group_numbers.get, groups))
        n_targets = len(data.settings.targets)
        examples = data.examples().filter(F.col("group_no").isin(group_numbers))
        means, units = _compute_means_and_scales(data, examples, group_numbers)
        self.means = means.ravel()
        self.units = units.ravel()
        self.n_targets = n_targets
        self._n_numeric = max(len(layout.numeric) for layout in data.layouts.values())

        # Keep each group in as few partitions as its size allows, since each one emits histograms for the group's models.
        row_counts = [size.n_rows for size in sizes]
        n_tasks = _n_tasks(spark, sizes)
        *row_offsets, n_rows = accumulate(row_counts, initial=0)
        self._sizes = sizes
        self._work_dealt = _estimate_group_costs(sizes, np.ones(means.size, bool)).sum()
        lookup_rows = list(
            zip(
                group_numbers,
                range(0, means.size, n_targets),
                row_offsets,
                row_counts,
                means.tolist(),
                units.tolist(),
            )
        )
        lookup_schema = "group_no int, first_model int, first_row long, n_rows long, means array<double>, units array<double>"
        residual_template = (
            "rint((labels[{0}] - means[{0}]) / units[{0}]) * units[{0}] AS residual_{0}"
        )
        self._table = RollingTable(clone_session(spark, _PASS_SETTINGS), "residuals")
        self._recent = [Forest.unsplit(means.size, depth)]
        self.rows = self._table.write(
            examples.join(
                F.broadcast(create_local_dataframe(spark, lookup_rows, lookup_schema)),
                "group_no",
            )
            .withColumn(
                "task",
                F.expr(
                    f"int((first_row + pmod(draw, n_rows)) * {n_tasks} DIV {n_rows})"
                ),
            )
            .selectExpr(
                *_FIXED_COLUMNS,
                *map(residual_template.format, range(n_targets)),
                "task",
            )
            .repartitionById(n_tasks, F.col("task"))
            .drop("task")
            .sortWithinPartitions("first_model", "is_test")
        )

    @cached_property
    def blocks(self) -> DataFrame:
        """The rows packed into blocks keyed by ``first_model``, with one field per feature. See ``iter_block_rows``."""
        self._configure(_BLOCK_WRITE_SETTINGS)
        build_blocks = partial(_build_initial_blocks, n_numeric=self._n_numeric)
        blocks = self._table.write(self.rows.mapInArrow(build_blocks, BLOCK_COLUMNS))
        self._configure(_BLOCK_READ_SETTINGS)
        return blocks

    def _configure(self, settings: dict[str, str]) -> None:
        """Apply Spark settings to the session, which is used only by this table."""
        for name, value in settings.items():
            self.rows.sparkSession.conf.set(name, value)

    def subtract(self, trees: Forest, active_mask: np.ndarray) -> None:
        """Lazily subtract one new tree per model. Rows that no active model needs are dropped at the next checkpoint."""
        if len(self._recent) == TREES_PER_CHECKPOINT:
            self._rewrite(active_mask)
        self._recent.append(trees)

    def _rewrite(self, active_mask: np.ndarray) -> None:
        def update_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first_model, rows in iter_block_rows(batches):
                inputs = bin_matrix(rows["inputs"])
                residuals = get_residuals(rows)
                (active_targets,) = active_mask[
                    first_model : first_model + len(residuals)
                ].nonzero()
                for target in active_targets:
                    residuals[target] = residuals[target] - get_pending_trees(
                        broadcast_trees, first_model + target
                    ).predict(inputs)
                if active_targets.size:
                    columns = [rows["is_test"], rows["inputs"], *residuals]
                    yield from _split_into_blocks(
                        first_model, pa.record_batch(columns, rows.schema)
                    )

        with self.pending_trees(()) as broadcast_trees:
            blocks, group_costs = self.blocks.mapInArrow(
                update_residuals, BLOCK_COLUMNS
            ), _estimate_group_costs(self._sizes, active_mask)
            if group_costs.sum() < _REPARTITION_THRESHOLD * self._work_dealt:
                blocks, self._work_dealt = (
                    self._dealt(blocks, group_costs),
                    group_costs.sum(),
                )
            self.blocks, self._recent = self._table.write(blocks), []

    def _dealt(self, blocks: DataFrame, group_costs: np.ndarray) -> DataFrame:
        """Assign each group a partition range proportional to its cost, so the remaining models use all cores."""
        n_tasks = _n_tasks(
            blocks.sparkSession, list(compress(self._sizes, group_costs))
        )
        widths = group_costs * n_tasks / group_costs.sum()
        start_sql, width_sql = (
            f"array({', '.join(f'{value:f}D' for value in values)})[int(key DIV {self.n_targets})]"
            for values in (widths.cumsum() - widths, widths)
        )
        return (
            blocks.withColumn(
                "task",
                F.expr(f"int({start_sql} + {width_sql} * ({_UNIFORM_SPREAD_SQL}))"),
            )
            .repartitionById(n_tasks, F.col("task"))
            .drop("task")
            .sortWithinPartitions("key")
        )

    @contextmanager
    def pending_trees(self, partial_trees: Iterable[Forest]) -> Iterator[Broadcast]:
        """Broadcast the trees not yet applied to the table, followed by ``partial_trees`` (under 30 kB per model)."""
        features, bins, values = (
            np.stack(arrays, axis=1) for arrays in zip(*self._recent, *partial_trees)
        )
        arrays_by_model = features, np.minimum(bins, MAX_BINS).astype(np.uint8), values
        broadcast_trees = self.rows.sparkSession.sparkContext.broadcast(arrays_by_model)
        try:
            yield broadcast_trees
        finally:
            broadcast_trees.destroy()


def iter_block_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Unpack batches of ``Residuals.blocks`` into ``(first_model, rows)`` pairs, each covering a single group."""
    return (
        (first_model, _concat_blocks(unpacked(blocks)))
        for first_model, blocks in split_batches_by(batches, "key")
    )


def get_residuals(rows: pa.RecordBatch) -> list[np.ndarray]:
    """Return the residual columns of a batch, one array per target."""
    return [
        rows[name].to_numpy()
        for name in rows.column_names
        if name not in _FIXED_COLUMNS
    ]


def get_pending_trees(broadcast_trees: Broadcast, model_idx: int) -> Forest:
    """Return one model's trees from the ``Residuals.pending_trees`` broadcast."""
    return Forest(*(array[model_idx] for array in broadcast_trees.value))


def _n_tasks(spark: SparkSession, sizes: Sequence[GroupSize]) -> int:
    cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(
        sum(size.n_rows for size in sizes) / (cores * _SHARDS_PER_TASK * ROWS_PER_SHARD)
    )
    return min(cores * n_waves, sum(size.n_shards for size in sizes))


def _estimate_group_costs(
    sizes: Sequence[GroupSize], active_mask: np.ndarray
) -> np.ndarray:
    """Estimate each group's cost per pass. Reading a row costs about as much as adding it to one model's histogram."""
    n_models = active_mask.reshape(len(sizes), -1).sum(axis=1)
    return np.array([size.n_rows for size in sizes]) * (n_models + (n_models > 0))


def _concat_blocks(blocks: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate blocks with all training rows before the test rows, matching the order within each block."""
    train_counts = [block["is_test"].false_count for block in blocks]
    slices = [block[:n_train] for block, n_train in zip(blocks, train_counts)] + [
        block[n_train:] for block, n_train in zip(blocks, train_counts)
    ]
    return pa.concat_batches(list(filter(len, slices)))


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch], n_numeric: int
) -> Iterator[pa.RecordBatch]:
    for first_model, rows in split_batches_by(batches, "first_model"):
        inputs = bin_fields(bin_matrix(rows["inputs"]), n_numeric)
        rows = rows.set_column(_FIXED_COLUMNS.index("inputs"), "inputs", inputs)
        yield from _split_into_blocks(first_model, rows.drop_columns("first_model"))


def _split_into_blocks(
    first_model: int, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    block_size = math.ceil(ROWS_PER_SHARD / _BLOCKS_PER_SHARD)
    return (
        packed(first_model, rows.slice(start, block_size))
        for start in range(0, len(rows), block_size)
    )


def _compute_means_and_scales(
    data: TrainingSet, examples: DataFrame, group_numbers: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the training label mean and the quantisation unit for each group and target.

    A histogram includes each residual once per feature. Their sum, in units, must fit in a double's 52-bit mantissa.
    """
    n_targets = len(data.settings.targets)
    n_features = max(len(layout.names) for layout in data.layouts.values())
    labels_df = examples.filter("NOT is_test").select(
        "group_no", F.posexplode("labels").alias("target", "label")
    )
    sum_bound = F.expr(
        f"sqrt(avg(label * label)) * greatest(count(*) * {n_features}, pow(2, 22))"
    )
    stats_by_key = {
        row[:2]: row[2:]
        for row in labels_df.groupBy("group_no", "target")
        .agg(F.avg("label"), sum_bound)
        .collect()
    }
    stats = np.array(
        [
            [stats_by_key[group_no, target] for target in range(n_targets)]
            for group_no in group_numbers
        ]
    )
    return stats[..., 0], np.ldexp(1.0, np.frexp(stats[..., 1])[1] - 52)
