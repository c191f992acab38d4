"""Find the records covered by right-to-erasure requests.

A message matches a request by customer ID or email. An order version may lack both, so a match
extends to every message for the same order.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.identity import (
    account_identifier,
    digest,
    email_identifier,
    identifiers,
)
from orderlake.operators.key_set import KeySet, bloom_semi_join
from orderlake.operators.search import find_nearest_seeds
from orderlake.operators.skew import HotKeys, salted_join
from orderlake.session import fits_broadcast_threshold
from orderlake.sources.scratch import ScratchDir, materialize
from orderlake.sources.tables import Table

IDENTITY_COLUMNS = ("order_id", "customer_id", "customer_email")


def matching(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the messages that match a request, with one row per matching ``identifier``."""
    exploded = messages.withColumn("identifier", F.explode(identifiers()))
    return salted_join(
        exploded, _distinct_identifiers(requests), ["identifier"], "left_semi"
    )


def sender(columns: Collection[str]) -> Column:
    """Return the SHA-256 digests of the sender's account and email, where ``columns`` has them."""
    if "sender_digests" in columns:
        return F.col("sender_digests")
    id_exprs = {
        "customer_id": account_identifier(),
        "customer_email": email_identifier(),
    }
    digests = [
        digest(identifier) for name, identifier in id_exprs.items() if name in columns
    ]
    return (
        F.array_compact(F.array(*digests)).cast("array<string>").alias("sender_digests")
    )


def extract_identities(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``order_id`` and the :func:`sender` digests, tolerating missing identity columns."""
    return df.select(_order_id(df.columns), sender(df.columns), *extra_columns)


def to_erasure_records(requests: DataFrame) -> DataFrame:
    """Convert requests to erasure records, which hold either a ``digest`` or an ``order_id``."""
    digests = requests.select(
        F.explode(sender(requests.columns)).alias("digest")
    ).distinct()
    return digests.withColumn("order_id", F.lit(None).cast("string"))


class ErasureTargets:
    """Keys to erase, resolved once from :func:`extract_identities` so full rows need only one join.

    A target is an order ID, or the sender for rows without one. If the targets are too large to
    broadcast, a Bloom filter is broadcast instead, and only rows that pass it are shuffled and
    joined.
    """

    def __init__(
        self, identities: DataFrame, erasure_records: DataFrame, scratch: ScratchDir
    ):
        self._digests = erasure_records.select("digest").dropna()
        self._scratch = scratch
        exploded = identities.withColumn("digest", F.explode("sender_digests"))
        matches = bloom_semi_join(exploded, self._digests, "digest", scratch)
        known_orders = erasure_records.select("order_id").dropna()
        targets = [df.select(_target(df.columns)) for df in (matches, known_orders)]
        self._targets = scratch.keep(targets[0].union(targets[1]).distinct())
        self._stored = identities.select(_target(identities.columns))

    @property
    def need_shuffle(self) -> bool:
        """Whether the targets are too large to broadcast, so some rows lose their partitioning."""
        return not fits_broadcast_threshold(self._targets)

    def record(self) -> DataFrame:
        """Return the input erasure records plus all order IDs resolved from them."""
        order_ids = self._targets.select("_target.order_id").dropna()
        return self._digests.unionByName(order_ids, allowMissingColumns=True)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` to erase."""
        candidates, _ = self._sift(df)
        return self._join(candidates, self._targets, "left_semi")

    def removed_from(
        self, df: DataFrame, destination: Table | None = None
    ) -> DataFrame:
        """Return the rows to retain, repartitioning shuffled rows for ``destination`` if given."""
        candidates, unmatched = self._sift(df)
        retained = self._join(candidates, self._targets, "left_anti")
        if unmatched is None:
            return retained
        return unmatched.unionByName(
            destination.gathered(retained) if destination else retained
        )

    def marked(self, df: DataFrame) -> DataFrame:
        """Add an ``erased`` flag that is true for the rows to erase."""
        target_flags = self._targets.withColumn("erased", F.lit(True))
        candidates, unmatched = self._sift(df)
        flagged = self._join(candidates, target_flags, "left")
        if unmatched is not None:
            flagged = flagged.unionByName(unmatched, allowMissingColumns=True)
        return flagged.fillna(False, ["erased"])

    def traces_in(self, identities: DataFrame) -> int:
        """Count occurrences of recorded digests and orders in :func:`extract_identities` output."""
        traces = F.explode(F.array_append("sender_digests", F.col("order_id"))).alias(
            "trace"
        )
        target_keys = self.record().select(
            F.coalesce("digest", "order_id").alias("trace")
        )
        return bloom_semi_join(
            identities.select(traces), target_keys, "trace", self._scratch
        ).count()

    @cached_property
    def _keys(self) -> KeySet:
        return KeySet(self._targets, "_target", self._scratch)

    @cached_property
    def _hot(self) -> HotKeys:
        candidates, _ = self._keys.sift(self._stored)
        return HotKeys(candidates, ["_target"])

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return join candidates keyed by ``_target``, and any rows the Bloom filter ruled out."""
        keyed = df.withColumn("_target", _target(df.columns))
        if not self.need_shuffle:
            return keyed, None
        candidates, unmatched = self._keys.sift(keyed)
        return candidates, unmatched.drop("_target")

    def _join(self, keyed: DataFrame, targets: DataFrame, how: str) -> DataFrame:
        if not self.need_shuffle:
            return keyed.join(F.broadcast(targets), "_target", how).drop("_target")
        return self._hot.join(keyed, targets, ["_target"], how).drop("_target")


def resolve_linked_accounts(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the accounts reachable from each request in the account-email graph.

    ``links`` is the shortest path length. Each identifier is searched from only once, even if it
    appears in several requests.
    """
    account = F.when(account_identifier().isNotNull(), F.col("customer_id")).alias(
        "member"
    )
    email = email_identifier().alias("hub")
    edges = materialize(messages.select(account, email).dropna().distinct())

    # A seed's label is its distance, in edges, from the identifier.
    account_seeds = requests.select(account_identifier(), account, F.lit(0)).dropna()
    email_edges = salted_join(
        edges, requests.select(email).distinct(), ["hub"], "left_semi"
    )
    seeds = account_seeds.union(email_edges.select("hub", "member", F.lit(1))).toDF(
        "identifier", "member", "label"
    )
    reachable = find_nearest_seeds(edges, seeds, ["identifier"])

    request_identifiers = requests.select(
        "request_id", F.explode(identifiers()).alias("identifier")
    )
    # Each hop spans two edges: account to email to account.
    return (
        salted_join(reachable, request_identifiers, ["identifier"])
        .groupBy("request_id", F.col("member").alias("customer_id"))
        .agg(F.min(2 * F.col("hops") + F.col("label")).alias("links"))
    )


def _distinct_identifiers(df: DataFrame) -> DataFrame:
    return df.select(F.explode(identifiers()).alias("identifier")).distinct()


def _order_id(columns: Collection[str]) -> Column:
    value = F.col("order_id") if "order_id" in columns else F.lit(None)
    return value.cast("string").alias("order_id")


def _target(columns: Collection[str]) -> Column:
    fallback_sender = F.when(_order_id(columns).isNull(), sender(columns)).alias(
        "sender_digests"
    )
    return F.struct(_order_id(columns), fallback_sender).alias("_target")
