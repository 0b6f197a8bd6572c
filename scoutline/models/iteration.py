"""Checkpointing for iterative algorithms."""

from pyspark.sql import DataFrame

from scoutline.sources.filesystem import ManagedFolder
from scoutline.sources.scratch import application_folder, write_and_reopen


class IterationCheckpointer:
    """Checkpoints each iteration to shared storage to truncate lineage, then deletes the previous checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._current: ManagedFolder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        spark = state.sparkSession
        folder = ManagedFolder(spark, application_folder(spark), self._label)
        checkpointed = write_and_reopen(state, folder.path)
        if self._current:
            self._current.remove()
        self._current = folder
        return checkpointed
