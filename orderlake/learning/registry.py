"""Save and load fitted models in the warehouse. A new version replaces the previous one atomically."""

from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable

from orderlake.sources.warehouse import Warehouse

Stored = TypeVar("Stored", bound=MLReadable)


def save_model(
    warehouse: Warehouse, name: str, model: MLWritable, **settings: float
) -> None:
    """Save a model along with any `settings` needed for scoring."""
    with warehouse.change() as transaction:
        model.save(transaction.new_folder(name))
        transaction.set_note(f"{name}.settings", settings)


def load_model_settings(warehouse: Warehouse, name: str) -> dict[str, float]:
    return warehouse.snapshot().note(f"{name}.settings")


def load_model(warehouse: Warehouse, name: str, model_class: type[Stored]) -> Stored:
    return model_class.load(warehouse.snapshot().folder(name))
