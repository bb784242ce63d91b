"""Value model persistence. A snapshot's notes reference its model, so it is published atomically with the tables."""

from __future__ import annotations

from pitchledger.operators.forest import ValueModel
from pitchledger.sources.forests import TrainedForest, read_forest
from pitchledger.sources.snapshots import Snapshot


def with_model(snapshot: Snapshot, model: ValueModel) -> Snapshot:
    """Save ``model`` and attach it to ``snapshot`` without publishing. An unfitted model clears the reference."""
    if model.fitted is None:
        return snapshot.note(value_model=None)
    folder = snapshot.new_folder("value_model")
    if isinstance(model.fitted, TrainedForest):
        model.fitted.save(folder)
    else:
        model.fitted.write().session(snapshot.spark).save(folder)
    metadata = {
        name: value
        for name, value in vars(model).items()
        if name not in ("fitted", "flat")
    }
    return snapshot.note(value_model={**metadata, "forest": folder})


def load_model(snapshot: Snapshot) -> ValueModel:
    """Load the model most recently saved by ``with_model``."""
    metadata = snapshot.notes.get("value_model")
    if not metadata:
        raise FileNotFoundError(f"no model has been saved to {snapshot.location}")
    forest, flat_forest = read_forest(snapshot.spark, metadata["forest"])
    return ValueModel(
        forest,
        **{name: value for name, value in metadata.items() if name != "forest"},
        flat=flat_forest,
    )
