"""Full builds: from extract files to bank tables, and from those to the training set.

A build first unpublishes the tables it will replace, so a warehouse never exposes a mix of old and
new tables. Rerun an interrupted build; with ``resume`` it keeps the tables already completed.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame

from creditloom.cleaning.bank import Bank
from creditloom.concurrency import run_concurrently
from creditloom.features.feature_set import OUTPUT_TABLE_NAMES, FeatureSet, Store
from creditloom.schemas import KINDS
from creditloom.storage.warehouse import Warehouse


def load_bank(
    extract_dir: str,
    warehouse: Warehouse,
    *,
    corrected: bool = False,
    resume: bool = False
) -> Bank:
    """Read, clean and store the eight source tables in an extract directory."""
    cleaned = Bank.from_extracts(warehouse.spark, extract_dir, corrected=corrected)
    store = _prepare_store(warehouse, KINDS, resume)
    run_concurrently(
        warehouse.spark, lambda kind: store(kind, lambda: cleaned.table(kind)), KINDS
    )
    return Bank.from_warehouse(warehouse)


def build_features(
    bank: Bank, warehouse: Warehouse, *, resume: bool = False
) -> DataFrame:
    """Write the ten feature tables in dependency order and return the training set."""
    features = FeatureSet(
        bank, _prepare_store(warehouse, OUTPUT_TABLE_NAMES.values(), resume)
    )
    run_concurrently(
        warehouse.spark, lambda table: getattr(features, table), OUTPUT_TABLE_NAMES
    )
    return features.training_dataset


def build_training_set(
    extract_dir: str, warehouse: Warehouse, *, resume: bool = False
) -> DataFrame:
    """Build and store the training set and all intermediate tables from an extract directory."""
    _prepare_store(warehouse, OUTPUT_TABLE_NAMES.values(), resume)
    return build_features(
        load_bank(extract_dir, warehouse, resume=resume), warehouse, resume=True
    )


def _prepare_store(
    warehouse: Warehouse, table_names: Iterable[str], resume: bool
) -> Store:
    """Unpublish the tables unless resuming, and return a function that writes a table if missing.

    Threads that request the same table wait for the first one and share its result or exception.
    """
    if not resume:
        for name in table_names:
            warehouse.withdraw(name)
    futures: dict[str, Future] = {}

    def store(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        future = Future()
        if futures.setdefault(name, future) is future:
            try:
                if not warehouse.has(name):
                    warehouse.replace(name, compute())
                future.set_result(None)
            except BaseException as exc:
                future.set_exception(exc)
        futures[name].result()
        return warehouse.read(name)

    return store
