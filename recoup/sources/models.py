"""Versioned model storage in the warehouse. Saving never overwrites an earlier version."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel

from recoup.runtime.files import Journal
from recoup.sources.stored import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel | None) -> None:
    """Write the model to a new directory, then publish it as the latest version of ``name``.

    Passing ``None`` records that there was no training data.
    """
    model_dir = None
    if model is not None:
        model_dir = f"fit-{uuid.uuid4().hex}"
        model.save(warehouse.location(f"{name}/{model_dir}"))
    releases = _open_release_journal(warehouse, name)
    version, _ = releases.latest()
    releases.publish(version, {"folder": model_dir})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest committed version of ``name``, or ``None`` if it had no training data."""
    version, release = _open_release_journal(warehouse, name).latest()
    if not version:
        raise FileNotFoundError(f"no model is saved at {warehouse.location(name)}")
    if release["folder"] is None:
        return None
    return PipelineModel.load(warehouse.location(f"{name}/{release['folder']}"))


def _open_release_journal(warehouse: Warehouse, name: str) -> Journal:
    return Journal(warehouse.spark, warehouse.location(f"{name}/_releases"))
