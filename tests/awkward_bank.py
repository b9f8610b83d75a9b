"""A small synthetic bank dataset covering the data quality issues an extract can have.

All values, including the corrupt ones, are synthetic. Foreign keys are skewed: one account, one
client and one district each receive about a third of the references to their table, and one ledger
entry is duplicated hundreds of times. The only invariants are that record ids are never null and
that rows with the same id are exact duplicates; the extract files violate even those.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.cleaning import codes
from creditloom.schemas import KINDS, RAW_COLUMNS, SOURCE_TABLES
from creditloom.sources.extracts import QUOTED_KINDS
from creditloom.sources.tables import table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_DATES = [
    None,
    "",
    "990229",
    "000229",
    "001301",
    "980100",
    " 90101",
    "+90101",
    "9901011",
]
EDGE_CASE_DATES += ["??????", "99010\n", "९९०१०१", "700101", "691231"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "?",
    "n/a",
    " 12 ",
    "1e3",
    "-2.5",
    "+.5",
    "7.",
    "1e30",
    "0",
    "1,5",
]
EDGE_CASE_AMOUNTS = [
    None,
    "0",
    "-0.40",
    "-0.50",
    "0.50",
    "9999999999.99",
    "-9999999999.99",
]
EDGE_CASE_CODES = [None, "", '""', '" "', '"Z"', '"Ž"', '"SIPO X UVER"', '"Household"']
EDGE_CASE_CODES += ['"nájem 🏠 za byt"']
EDGE_CASE_ACCOUNTS = [
    None,
    "\r",
    '"000"',
    '" 0042 "\r',
    '"4 2"',
    "9" * 20,
    "0" * 21,
    '"-7"',
]


def write_tables(source_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    for name, columns in SOURCE_TABLES.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(source_dir), name)
        )
    return str(source_dir)


class EdgeCaseBank:
    """Generates the source tables from a seed."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)
        self.districts = list(range(1, 9))
        self.accounts = [7, -3, 2**62, *range(100, 160)]
        self.clients = [11, -5, 2**40, *range(200, 270)]
        self.rights = list(range(300, 460))
        self.entries = [-9, *self.random.sample(range(2**32, 2**32 + 2**25), 2500)]

    def tables(self) -> dict[str, list[tuple]]:
        """Generate the rows of every source table."""
        ids = {
            "account": self.accounts,
            "client": self.clients,
            "disp": self.rights,
            "card": range(500, 560),
            "order": range(600, 700),
            "loan": range(5100, 5190),
            "trans": self.entries,
            "district": self.districts,
        }
        raw = {
            kind: [getattr(self, kind)(record_id) for record_id in ids[kind]]
            for kind in KINDS
        }
        lines = [line for kind in KINDS for line in self.extract_lines(kind, raw[kind])]
        raw["trans"] += [raw["trans"][5]] * 800
        tables = {f"raw_{kind}": self.with_copies(rows) for kind, rows in raw.items()}
        feed = self.with_copies([self.delivery(feed_id) for feed_id in range(400)])
        return dict(
            tables, raw_district=raw["district"], trans_feed=feed, extract_lines=lines
        )

    def account(self, account_id: int) -> tuple:
        frequency = self.pick(
            list(codes.FREQUENCIES), [None, "poplatek tydne", " X", 'A;"B"']
        )
        return account_id, self.link(self.districts), frequency, self.day()

    def client(self, client_id: int) -> tuple:
        month = self.random.randint(1, 12) + self.random.choice([0, 50])
        birth_number = (
            f"{self.random.randint(20, 85)}{month:02}{self.random.randint(1, 28):02}"
        )
        edge_cases = [
            None,
            "",
            "605229",
            "000229",
            "701301",
            "705001",
            "7162",
            "71x213",
            "716213/1234",
        ]
        return (
            client_id,
            self.pick([birth_number], edge_cases),
            self.link(self.districts[:-1]),
        )

    def disp(self, disp_id: int) -> tuple:
        edge_cases = [None, '""', '"owner"', '" OWNER"\r', '"CO-OWNER"', '"OW"NER 2"']
        role = self.pick(['"OWNER"\r', '"OWNER"', '"DISPONENT"\r'], edge_cases)
        return disp_id, self.link(self.clients), self.link(self.accounts), role

    def card(self, card_id: int) -> tuple:
        issued = self.day()
        card_type = self.pick(
            ["classic", "gold"], [None, 'gold "plus"', "classic; spare", '"']
        )
        return (
            card_id,
            self.link(self.rights),
            card_type,
            issued and f"{issued} 00:00:00\r",
        )

    def order(self, order_id: int) -> tuple:
        account_id = self.link(self.accounts)
        return (
            order_id,
            account_id,
            *self.payee(),
            self.amount(),
            self.code(codes.ORDER_PURPOSES),
        )

    def loan(self, loan_id: int) -> tuple:
        duration = self.pick([1, 7, 12, 24], [None, 0, -3, 2**31 - 1])
        payments = self.amount()
        amount = self.pick(
            [round((duration or 0) % 100 * (payments or 0))], [None, 0, -1, 12345]
        )
        edge_case_statuses = [None, '""', '"a"', '"d"', '"A "', '"X"']
        status = self.pick(['"A"', '"B"', '"C"\r', '"D"'], edge_case_statuses)
        account_id = self.link(self.accounts)
        return loan_id, account_id, self.day(), amount, duration, payments, status

    def trans(self, trans_id: int | None) -> tuple:
        balance = self.pick(
            [f"{self.random.uniform(-3000, 9000):.2f}"], EDGE_CASE_AMOUNTS[:5]
        )
        return (
            trans_id,
            self.link(self.accounts),
            self.day(),
            self.code([*codes.ENTRY_TYPES, codes.STANDARD_WITHDRAWAL_CODE]),
            self.code(codes.OPERATIONS),
            self.amount(),
            balance and Decimal(balance),
            self.code(codes.ENTRY_PURPOSES),
            *self.payee(),
        )

    def district(self, district_id: int) -> tuple:
        measures = [f"{self.random.uniform(1, 9000):.3f}" for _ in range(13)]
        region = self.pick(['"západ"', '"jih"'], [None, '"j"ih"'])
        return (
            district_id,
            '"Město"',
            region,
            *(self.pick([m], EDGE_CASE_NUMBERS) for m in measures),
        )

    def delivery(self, feed_id: int) -> tuple:
        delivered_at = datetime(2000, 12, 1) + timedelta(
            hours=11 * self.random.randrange(20)
        )
        trans_id = self.pick([*self.entries[:80], *range(2**33, 2**33 + 80)], [None])
        return feed_id, delivered_at, *self.trans(trans_id)

    def extract_lines(self, kind: str, rows: list[tuple]) -> list[tuple]:
        lines = self.with_copies([*(self.line(kind, row) for row in rows), "", ";;;"])
        # Unlike the raw tables, extract files can contain conflicting records with the same id.
        lines += [
            self.line(kind, (row[0], *next_row[1:]))
            for row, next_row in pairwise(rows[:6])
        ]
        files = {
            f"{kind} one.asc": (lines[::2], "\r"),
            f"old/{kind}:2.asc": (lines[1::2], ""),
        }
        return [
            (file_name, line_no, kind, line + line_ending)
            for file_name, (body, line_ending) in files.items()
            for line_no, line in enumerate(
                ["1;2;a header that looks like data", *body], start=1
            )
        ]

    def line(self, kind: str, row: tuple) -> str:
        fields = []
        for value, data_type in zip(row, RAW_COLUMNS[kind].values(), strict=True):
            if (
                data_type != "string"
                and kind != "district"
                and self.random.random() < 0.04
            ):
                value = self.random.choice(EDGE_CASE_NUMBERS)
            text = "" if value is None else str(value).replace("\n", "")
            is_quoted = kind in QUOTED_KINDS and data_type == "string"
            fields.append('"' + text.replace('"', '""') + '"' if is_quoted else text)
        return ";".join(
            self.pick([fields] * 3, [fields[:-1], [*fields, "surplus", ""]])
        )

    def pick(self, typical_values: list, edge_cases: list):
        return self.random.choice(
            edge_cases if self.random.random() < 0.12 else typical_values
        )

    def link(self, ids: list[int]) -> int | None:
        return (
            ids[0] if self.random.random() < 0.33 else self.pick(ids, [None, 999_999])
        )

    def day(self) -> str | None:
        day = date(1998, 11, 1) + timedelta(days=5 * self.random.randrange(150))
        return self.pick([f"{day:%y%m%d}"], EDGE_CASE_DATES)

    def amount(self) -> Decimal | None:
        text = self.pick(["100.00", "100.49", "250.50", "1333.33"], EDGE_CASE_AMOUNTS)
        return text and Decimal(text)

    def code(self, valid_codes: list[str] | dict[str, str]) -> str | None:
        code = self.random.choice(list(valid_codes))
        variants = [code, f'"{code.lower()}"', f'"{code}"\r', f'"{code} "']
        return self.pick([f'"{code}"'], [*variants * 2, *EDGE_CASE_CODES])

    def payee(self) -> tuple[str | None, str | None]:
        bank = self.pick(['"AB"', '"C:D"'], [None, '""', '" "', '"ab"'])
        return bank, self.pick(['"00042"', '"0777"\r'], EDGE_CASE_ACCOUNTS)

    def with_copies(self, rows: list) -> list:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates
