"""Access to a bank's eight cleaned tables."""

from collections.abc import Callable
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.tables import clean_table
from creditloom.sources.extracts import read_extract
from creditloom.sources.tables import read_table
from creditloom.storage.warehouse import Warehouse


class Bank:
    """Cleaned tables by name, loaded lazily so that a job requires only the tables it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def from_raw(
        cls, spark: SparkSession, source: str, *, corrected: bool = False
    ) -> Self:
        """Create a bank from the raw Parquet tables in ``source``, cleaning them on read."""

        def load_table(name: str) -> DataFrame:
            return clean_table(
                name, read_table(spark, source, f"raw_{name}"), corrected=corrected
            )

        return cls(load_table)

    @classmethod
    def from_extracts(
        cls, spark: SparkSession, folder: str, *, corrected: bool = False
    ) -> Self:
        """Create a bank from the delimited extracts in ``folder``, cleaning them on read.

        If ``corrected`` is set, invalid numeric values become null instead of 0.
        """

        def load_table(name: str) -> DataFrame:
            raw = read_extract(spark, folder, name, junk=None if corrected else 0)
            return clean_table(name, raw, corrected=corrected)

        return cls(load_table)

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Self:
        """Create a bank from cleaned tables already loaded into the warehouse."""
        return cls(warehouse.read)

    @property
    def account(self) -> DataFrame:
        """Accounts: ``account_id, district_id, frequency, date``."""
        return self.table("account")

    @property
    def client(self) -> DataFrame:
        """Clients: ``client_id, gender, birth_date, district_id``."""
        return self.table("client")

    @property
    def disp(self) -> DataFrame:
        """Dispositions (client roles on accounts): ``disp_id, client_id, account_id, type``."""
        return self.table("disp")

    @property
    def card(self) -> DataFrame:
        """Cards: ``card_id, disp_id, type, issued``."""
        return self.table("card")

    @property
    def order(self) -> DataFrame:
        """Standing orders: ``order_id, account_id, bank_to, account_to, amount, k_symbol``."""
        return self.table("order")

    @property
    def loan(self) -> DataFrame:
        """Loans: ``loan_id, account_id, date, amount, duration, payments, status``."""
        return self.table("loan")

    @property
    def trans(self) -> DataFrame:
        """Transactions: ``trans_id, account_id, date, type, operation, amount, balance, k_symbol``,
        and the counterparty's ``bank`` and ``account``.
        """
        return self.table("trans")

    @property
    def district(self) -> DataFrame:
        """District statistics: ``district_id`` and ``a2`` to ``a16``."""
        return self.table("district")
