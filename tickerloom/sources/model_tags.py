"""Track which embedding model produced a table's vectors. Vectors from different models must never be mixed."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from tickerloom.models.embedding import Embedder
from tickerloom.schemas import DIMENSIONS
from tickerloom.sources.folders import Folder

_MODEL_TAG_FILE = "_model.json"


class ModelTag(NamedTuple):
    """An embedding model's name and vector dimensions. The name is None for externally generated vectors."""

    name: str | None = None
    dimensions: int = DIMENSIONS


def require_same_model(
    stored_tag: ModelTag, model: ModelTag | Embedder, location: str
) -> None:
    """Raise ``ValueError`` if the dimensions differ, or if both model names are known and differ."""
    if (
        stored_tag.dimensions != model.dimensions
        or len({stored_tag.name, model.name} - {None}) > 1
    ):
        raise ValueError(
            f"{location} holds vectors of the model {stored_tag.name!r} with {stored_tag.dimensions} values,"
            f" which cannot be mixed with {model.name!r} with {model.dimensions}."
        )


def read_model_tag(spark: SparkSession, location: str) -> ModelTag | None:
    """Return the table's model tag, or None if it has none."""
    folder = Folder(spark, location)
    return (
        ModelTag(**folder.read_json(_MODEL_TAG_FILE))
        if folder.has(_MODEL_TAG_FILE)
        else None
    )


def write_model_tag(
    spark: SparkSession, location: str, model: ModelTag | Embedder | None
) -> None:
    """Tag a table with its model before writing to it. Raise ``ValueError`` if an existing tag conflicts."""
    if model and (stored_tag := read_model_tag(spark, location)):
        require_same_model(stored_tag, model, location)
    elif model:
        Folder(spark, location).write_json(
            _MODEL_TAG_FILE, {"name": model.name, "dimensions": model.dimensions}
        )
