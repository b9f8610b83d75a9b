"""Audit how cleaning translates raw codes and where it falls back to a default."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning import codes
from creditloom.cleaning.tables import clean_trans
from creditloom.functions.text import recode, unquote


class _CodeColumn(NamedTuple):
    raw_name: str
    prepare: Callable[[str], Column]
    codes: Mapping[str, str]
    default: str | None = None


_ACCOUNT_CODES = {
    "account.frequency": _CodeColumn(
        "frequency", F.col, codes.FREQUENCIES, codes.DEFAULT_FREQUENCY
    )
}
_LEDGER_CODES = {
    "trans.type": _CodeColumn(
        "trans_type", unquote, codes.ENTRY_TYPES, codes.DEFAULT_ENTRY_TYPE
    ),
    "trans.operation": _CodeColumn("operation", unquote, codes.OPERATIONS),
    "trans.k_symbol": _CodeColumn("k_symbol", unquote, codes.ENTRY_PURPOSES),
}


def code_translation_audit(raw_account: DataFrame, raw_trans: DataFrame) -> DataFrame:
    """Return each distinct raw code and its translation; ``listed`` is false if it defaulted."""
    account_audit = _audit_codes(raw_account, _ACCOUNT_CODES)
    return account_audit.unionByName(_audit_codes(raw_trans, _LEDGER_CODES))


def entries_without_operation(raw_trans: DataFrame) -> DataFrame:
    """Return transactions whose cleaned operation is null, labelled missing, blank or unknown."""
    raw_op = F.col("raw_operation")
    reason = (
        F.when(raw_op.isNull(), "missing")
        .when(F.btrim(raw_op, F.lit('" \r')) == "", "blank")
        .otherwise("unknown")
    )
    return (
        clean_trans(raw_trans.withColumn("raw_operation", F.col("operation")))
        .filter(F.isnull("operation"))
        .select(
            "trans_id",
            "account_id",
            "date",
            "amount",
            "k_symbol",
            raw_op,
            reason.alias("reason"),
        )
    )


def _audit_codes(raw_df: DataFrame, specs: Mapping[str, _CodeColumn]) -> DataFrame:
    """Count the raw values of all code columns in one scan, then translate each value once."""
    raw_values = raw_df.select(
        *(F.col(spec.raw_name).alias(name) for name, spec in specs.items())
    )
    group_cols = ["code_column", "raw_value"]
    value_counts = raw_values.unpivot([], None, *group_cols).groupBy(group_cols).count()

    def by_code_column(
        build_expr: Callable[[_CodeColumn], Column | str | None],
    ) -> Column:
        name = F.col("code_column")
        return F.coalesce(
            *(F.when(name == key, build_expr(spec)) for key, spec in specs.items())
        )

    translation = by_code_column(
        lambda spec: recode(spec.prepare("raw_value"), spec.codes)
    )
    return value_counts.select(
        "code_column",
        "raw_value",
        F.coalesce(translation, by_code_column(lambda spec: spec.default)).alias(
            "clean_value"
        ),
        translation.isNotNull().alias("listed"),
        F.col("count").alias("row_count"),
    )
