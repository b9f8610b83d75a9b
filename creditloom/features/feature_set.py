"""The ten feature tables of a bank and how they depend on each other."""

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame

from creditloom.cleaning.bank import Bank
from creditloom.features import (
    behaviour,
    districts,
    history,
    holders,
    solvency,
    training,
)
from creditloom.operators.skew import bounded_join

# The name that each feature table is stored under; existing reports rely on these spellings.
OUTPUT_TABLE_NAMES = {
    "district_demographics": "demos",
    "cards_before_loan": "client_cc",
    "transactions_before_loan": "trxb4loan",
    "client_demographics": "client_demos",
    "account_features": "act_f",
    "applicant_features": "client_f",
    "district_debt_service": "distrtict_gds",
    "monthly_solvency_ratios": "loanratios",
    "loan_behaviour": "loanratios1",
    "training_dataset": "mldataset_1",
}

# Takes a table's stored name and a function that computes it, and returns the rows to go on with.
Store = Callable[[str, Callable[[], DataFrame]], DataFrame]


def _feature_table(compute: Callable[["FeatureSet"], DataFrame]) -> cached_property:
    @wraps(compute)
    def through_store(features: "FeatureSet") -> DataFrame:
        if features.store is None:
            return compute(features)
        return features.store(
            OUTPUT_TABLE_NAMES[compute.__name__], lambda: compute(features)
        )

    return cached_property(through_store)


class FeatureSet:
    """Builds each feature table on first use, after the tables that it depends on.

    By default the tables are frames that compose into one plan. With a ``store`` that writes
    them, each is computed once and the later ones read it back, so the ledger is joined only once.
    """

    def __init__(self, bank: Bank, store: Store | None = None):
        self.bank = bank
        self.store = store

    @_feature_table
    def district_demographics(self) -> DataFrame:
        """The five district measures that the features use."""
        return districts.district_demographics(self.bank.district)

    @_feature_table
    def cards_before_loan(self) -> DataFrame:
        """The cards that the account's holders had before each loan."""
        return holders.cards_before_loan(self.bank)

    @_feature_table
    def transactions_before_loan(self) -> DataFrame:
        """Each loan's history, entry by entry."""
        return history.transactions_before_loan(self.bank.trans, self.bank.loan)

    @_feature_table
    def client_demographics(self) -> DataFrame:
        """Every client with home-district demographics."""
        return districts.client_demographics(
            self.bank.client, self.district_demographics
        )

    @_feature_table
    def account_features(self) -> DataFrame:
        """Holder count and account age per loan."""
        return holders.account_features(self.bank)

    @_feature_table
    def applicant_features(self) -> DataFrame:
        """Gender, age and home district of each loan's applicants."""
        return districts.applicant_features(self.bank, self.district_demographics)

    @_feature_table
    def district_debt_service(self) -> DataFrame:
        """Mean instalment over average salary per district."""
        return districts.district_debt_service(self.bank, self.district_demographics)

    @_feature_table
    def monthly_solvency_ratios(self) -> DataFrame:
        """Month-weighted cover and solvency ratios per loan."""
        if self.store:
            return solvency.solvency_ratios_from_history(self.transactions_before_loan)
        return solvency.monthly_solvency_ratios(self.bank.trans, self.bank.loan)

    @_feature_table
    def loan_behaviour(self) -> DataFrame:
        """Balances and activity before each loan."""
        if self.store:
            return behaviour.loan_behaviour_from_history(self.transactions_before_loan)
        return behaviour.loan_behaviour(self.bank.trans, self.bank.loan)

    @_feature_table
    def training_dataset(self) -> DataFrame:
        """The label and the 27 features."""
        if self.store:
            cards = (
                self.cards_before_loan.groupBy("loan_id")
                .count()
                .toDF("loan_id", "cards")
            )
            accounts = self.account_features.join(cards, "loan_id", "left")
        else:
            accounts = holders.account_features_with_card_counts(self.bank)
        return training.training_dataset(
            self.loan_behaviour, accounts, self.rated_applicants
        )

    @cached_property
    def rated_applicants(self) -> DataFrame:
        """The applicants whose home district has a debt-service row, with it. Never stored."""
        applicants = self.applicant_features.drop("urbanratio")
        ratios = self.district_debt_service
        return bounded_join(applicants, ratios, "district_id", self.bank.district)
