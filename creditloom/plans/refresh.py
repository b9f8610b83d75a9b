"""Incremental refresh of behaviour features for late-arriving and corrected ledger records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.features.behaviour import distinct_loan_behaviour
from creditloom.operators.frames import filter_not_null, union_by_name
from creditloom.operators.skew import adaptive_skew_join
from creditloom.plans.ledger import StoredLedger
from creditloom.storage.keyed import AppendOnlyTable, MergeOnReadTable
from creditloom.storage.scratch import materialize


class StoredBehaviour:
    """Loan behaviour features computed from a stored ledger, counting duplicate records once.

    They stay current only if every feed is applied to the ledger through :meth:`refresh`.
    """

    def __init__(self, ledger: StoredLedger, loan: DataFrame):
        self._ledger = ledger
        self._loan = loan
        self._features = MergeOnReadTable(ledger.warehouse, "loan_behaviour", "loan_id")
        self._stale = AppendOnlyTable(ledger.warehouse, "stale_accounts", "account_id")

    def start(self) -> None:
        """Prepare for refreshes, computing features for all loans if none are stored yet."""
        self._features.start_from(lambda: self._compute(self._loan))
        self._stale.prepare(self._loan.select("account_id"))

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Apply a feed to the ledger and recompute features only for loans on affected accounts.

        Returns all features, each with a ``refresh_state`` of ``new``, ``changed`` or ``same``.
        """
        # A correction can move an entry to another account, overwriting the previous account id.
        # Persist the affected accounts first, so none are lost if the job is interrupted.
        self._stale.insert_new(self._touched_accounts(feed))
        self._ledger.merge(feed)

        affected_loans = adaptive_skew_join(
            self._loan.distinct(), self._stale.read(), "account_id", "left_semi"
        )
        loans = materialize(affected_loans)
        recomputed = materialize(self._with_state(self._compute(loans)))
        self._features.upsert(
            recomputed.filter(F.col("refresh_state") != "same"),
            removing=loans.join(recomputed, "loan_id", "left_anti"),
        )
        self._stale.clear()

        states = recomputed.select("loan_id", "refresh_state")
        features = self._features.read().join(states, "loan_id", "left")
        return features.fillna({"refresh_state": "same"})

    def _compute(self, loans: DataFrame) -> DataFrame:
        return distinct_loan_behaviour(self._ledger.read(), loans)

    def _touched_accounts(self, feed: DataFrame) -> DataFrame:
        incoming = filter_not_null(feed, "trans_id")
        trans_ids = incoming.select("trans_id").distinct()
        existing = self._ledger.read().join(trans_ids, "trans_id", "left_semi")
        return filter_not_null(
            union_by_name([incoming, existing]), "account_id"
        ).select("account_id")

    def _with_state(self, recomputed: DataFrame) -> DataFrame:
        values = F.struct(*recomputed.columns)
        existing = self._features.read().select("loan_id", values.alias("before"))
        state = (
            F.when(F.isnull("before"), "new")
            .when(values.eqNullSafe(F.col("before")), "same")
            .otherwise("changed")
        )
        joined = recomputed.join(existing, "loan_id", "left")
        return joined.select(*recomputed.columns, state.alias("refresh_state"))
