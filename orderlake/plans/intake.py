"""Ingest landing zone batches into bronze, excluding messages from erased data subjects."""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from orderlake.operators.erasure import ErasureTargets, extract_identities
from orderlake.plans import erasure
from orderlake.plans.bookmark import get_committed_batches
from orderlake.sources.lakehouse import MANUAL_RUN, Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.sources.scratch import ScratchDir


class BatchIngestion:
    """Loads the batches of a single run into bronze. All reads are lazy."""

    def __init__(
        self,
        lake: Lakehouse,
        landing: LandingZone,
        batches: Sequence[str],
        scratch: ScratchDir,
    ):
        self._lake = lake
        self._landing = landing
        self._batches = batches
        self._scratch = scratch

    @cached_property
    def messages(self) -> DataFrame:
        """The messages to load, in the bronze schema, with erased subjects filtered out."""
        targets = self._erased
        return (
            targets.removed_from(self._landed, self._lake.bronze)
            if targets
            else self._landed
        )

    def store(self, run_id: str, extra_partitions: Collection[str] = ()) -> None:
        """Overwrite the batches' bronze partitions, so rerunning a failed load adds no duplicates.

        If a new message links a stored order to an erased subject, that order is erased too.
        """
        lake, targets = self._lake, self._erased
        row_count = lake.bronze.replace_partitions(
            self.messages, {*self._batches, *extra_partitions}
        )
        lake.log(run_id, "bronze", row_count, f"{len(self._batches)} batches")
        if targets:
            if not erasure.find_unsuppressed_targets(lake, targets).isEmpty():
                stored_targets = erasure.resolve_stored_targets(
                    lake, targets.record(), self._scratch
                )
                erasure.erase_targets(lake, stored_targets, run_id)
                # Suppress last, so a rerun after an earlier failure detects the same orders again.
                erasure.suppress_targets(lake, stored_targets)
            suppressed_count = targets.among(self._identities).count()
            lake.log(run_id, "withheld", suppressed_count, "messages of erased people")

    @cached_property
    def _landed(self) -> DataFrame:
        return self._landing.read(self._batches)

    @cached_property
    def _identities(self) -> DataFrame:
        return self._scratch.keep(extract_identities(self._landed))

    @cached_property
    def _erased(self) -> ErasureTargets | None:
        if not self._lake.erased.exists():
            return None
        return ErasureTargets(self._identities, self._lake.erased.read(), self._scratch)


def load_bronze(
    lake: Lakehouse,
    landing: LandingZone,
    run_id: str = MANUAL_RUN,
    batches: Sequence[str] | None = None,
) -> None:
    """Overwrite bronze with the batches in the landing zone.

    Committed batches whose raw files have expired are preserved, as bronze holds the only copy.
    """
    with ScratchDir(lake.spark, "intake") as scratch:
        ingestion = BatchIngestion(
            lake, landing, landing.batches() if batches is None else batches, scratch
        )
        ingestion.store(
            run_id, lake.bronze.folders().keys() - get_committed_batches(lake)
        )
