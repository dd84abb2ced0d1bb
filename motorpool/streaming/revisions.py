"""Merge-on-read upserts for streaming tables that are too large to rewrite on every batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.operators.joins import in_range_of, skew_safe_semi_join
from motorpool.sources import Store

# Number of batches between compactions, which drop superseded rows.
_BATCHES_PER_COMPACTION = 256


@dataclass(frozen=True)
class VersionedTable:
    """A table where each batch appends all rows for its keys and reads use the latest revision."""

    name: str
    key: tuple[str, ...]

    def current(self, store: Store, touched: DataFrame | None = None) -> DataFrame:
        """Return the latest revision of each key, optionally limited to the keys in ``touched``."""
        rows = store[self.name]
        if touched is not None:
            candidates = rows.where(in_range_of(touched, self.key[-1]))
            rows = skew_safe_semi_join(candidates, touched, list(self.key))
        revision_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("revision"))
        )
        return (
            rows.withColumn("revision", revision_rank)
            .where("revision = 1")
            .drop("revision")
        )

    def revise(
        self,
        store: Store,
        rows: DataFrame,
        batch: int,
        also_append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Upsert ``rows`` by key, committing the batch with the table name as the job name."""
        if batch and batch % _BATCHES_PER_COMPACTION == 0:
            compacted = self.current(store).withColumn(
                "revision", F.lit(batch - 1).cast("long")
            )
            store.commit(replace={self.name: compacted})
        updates = rows.withColumn("revision", F.lit(batch).cast("long"))
        updates = updates.sortWithinPartitions(self.key[-1])
        store.commit(
            append={self.name: updates, **(also_append or {})},
            job=self.name,
            batch=batch,
        )
