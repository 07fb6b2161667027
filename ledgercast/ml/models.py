"""The fitted model container and concurrent training of the three model families."""

from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from queue import SimpleQueue
from threading import Event

import numpy as np
from pyspark import inheritable_thread_target

from ledgercast.ml.binning import BinnedSet, bin_inputs
from ledgercast.ml.boosting import DEEP, SHALLOW, fit_boosted
from ledgercast.ml.inputs import InputLayout
from ledgercast.ml.lasso import LinearPredictor, fit_lasso
from ledgercast.ml.settings import ModelSlot
from ledgercast.ml.training_set import TrainingSet
from ledgercast.ml.trees import Forest

BOOSTED_FAMILIES = {"gbm": SHALLOW, "xgboost": DEEP}
# Models that finish within the same polling interval are yielded as one batch.
YIELD_INTERVAL_SECONDS = 10.0


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted model and its scoring metadata. ``best_round`` is set when early stopping on test error is used."""

    name: str
    family: str
    slot: ModelSlot
    layout: InputLayout
    predictor: LinearPredictor | Forest
    best_round: int | None = None

    @property
    def n_rounds(self) -> int | None:
        return self.predictor.n_trees if isinstance(self.predictor, Forest) else None

    @property
    def n_bytes(self) -> int:
        return sum(np.asarray(field).nbytes for field in self.predictor)


def fit_models(
    data: TrainingSet, skipped: Collection[str] = ()
) -> Iterator[list[Model]]:
    """Fit the configured models, except those named in ``skipped``, and yield them in batches as they finish.

    The families run as concurrent Spark jobs to keep the executors busy. If one fails, its error is raised
    after all finished models have been yielded, so that no work is lost.
    """
    model_name = data.settings.model_name
    pending_slots = {
        family: slots
        for family in data.settings.families
        if (
            slots := [
                slot for slot in data.slots if model_name(family, slot) not in skipped
            ]
        )
    }
    binned = bin_inputs(data) if pending_slots.keys() & BOOSTED_FAMILIES else None
    result_queue, stop_event = SimpleQueue(), Event()

    @inheritable_thread_target(data.rows.sparkSession)
    def enqueue_models(models: Iterable[Model]) -> None:
        for model in models:
            if stop_event.is_set():
                return
            result_queue.put(model)

    with ThreadPoolExecutor() as pool:
        running = futures = [
            pool.submit(enqueue_models, _fit_family(data, binned, *item))
            for item in pending_slots.items()
        ]
        try:
            while running:
                _, running = wait(running, YIELD_INTERVAL_SECONDS)
                if models := [result_queue.get() for _ in range(result_queue.qsize())]:
                    yield models
        finally:
            stop_event.set()
    for future in futures:
        future.result()


def _fit_family(
    data: TrainingSet, binned: BinnedSet | None, family: str, slots: list[ModelSlot]
) -> Iterator[Model]:
    def build_model(
        slot: ModelSlot,
        predictor: LinearPredictor | Forest,
        best_round: int | None = None,
    ) -> Model:
        name = data.settings.model_name(family, slot)
        return Model(
            name, family, slot, data.layouts[slot.country], predictor, best_round
        )

    if boosting_params := BOOSTED_FAMILIES.get(family):
        for slot, result in fit_boosted(binned, slots, boosting_params):
            yield build_model(
                slot,
                result.forest,
                result.best_round if boosting_params.patience else None,
            )
    else:
        predictors = fit_lasso(data)
        yield from (build_model(slot, predictors[slot]) for slot in slots)
