"""Demographic features for districts, clients and loan applicants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.bank import Bank
from creditloom.functions.banking import is_owner
from creditloom.functions.dates import calendar_age
from creditloom.functions.numbers import zero_if_null, rounded_ratio
from creditloom.operators.frames import filter_not_null, union_by_name
from creditloom.operators.measures import count_measure, total
from creditloom.operators.point_in_time import totals_as_of, with_next_day_cutoff
from creditloom.operators.skew import many_to_many_join, adaptive_skew_join


def district_demographics(district: DataFrame) -> DataFrame:
    """Return urban ratio, average salary, 1995 and 1996 unemployment, and self-employment rate."""
    return district.select(
        "district_id",
        F.col("a10").alias("urbanratio"),
        F.col("a11").alias("avgsal"),
        F.col("a12").alias("un95"),
        F.col("a13").alias("un96"),
        (F.col("a14").cast("decimal(10,0)") / 1000)
        .cast("decimal(13,3)")
        .alias("selfemprate"),
    )


def client_demographics(client: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left join clients to their home-district demographics, leaving nulls where unmatched."""
    return adaptive_skew_join(client, demographics, "district_id", "left").drop(
        "district_id"
    )


def owner_profiles(bank: Bank) -> DataFrame:
    """Return each account's distinct owner profiles: gender, birth year and home district."""
    profile_columns = ["gender", "born", "district_id"]
    clients = bank.client.withColumn("born", F.trunc("birth_date", "year"))
    ownerships = bank.disp.filter(is_owner(F.trim("type"))).select(
        "client_id", "account_id"
    )
    owners = adaptive_skew_join(
        ownerships,
        clients.select("client_id", *profile_columns).distinct(),
        "client_id",
    )
    return owners.select("account_id", *profile_columns).distinct()


def applicants(bank: Bank) -> DataFrame:
    """Return each loan's distinct account owner profiles: gender, age and home district."""
    loan_dates = bank.loan.select("loan_id", "account_id", "date")
    loan_owners = many_to_many_join(loan_dates, owner_profiles(bank), "account_id")
    age = calendar_age("date", "born").alias("aplicant_age")
    return loan_owners.select("loan_id", "gender", age, "district_id").distinct()


def applicant_features(bank: Bank, demographics: DataFrame) -> DataFrame:
    """Return gender, age and home-district demographics for the owners of each loan's account.

    Owners with identical values are deduplicated. Age is the difference in calendar years,
    regardless of whether the birthday has passed.
    """
    return adaptive_skew_join(applicants(bank), demographics, "district_id").select(
        "loan_id", "gender", "aplicant_age", *demographics.columns
    )


def district_debt_service(bank: Bank, demographics: DataFrame) -> DataFrame:
    """Compute the debt-service ratio (``gds``) for each district with loans and resident clients.

    The ratio is mean instalment divided by average salary, with loans assigned to their account's
    district. All loans are included regardless of date, so this feature leaks future data;
    :func:`point_in_time_debt_service` does not. A district with multiple demographics rows gets
    one output row for each, and its ``gds`` uses the maximum salary across them.
    """
    account_totals = bank.loan.groupBy("account_id").agg(
        F.sum("payments").alias("instalments"), F.count("payments").alias("loans")
    )
    loan_accounts = adaptive_skew_join(
        bank.account.select("account_id", "district_id"), account_totals, "account_id"
    )
    residents = bank.client.select("district_id", F.lit(True).alias("inhabited"))
    ratios = (
        union_by_name(
            [loan_accounts, residents, demographics.select("district_id", "avgsal")]
        )
        .groupBy("district_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("instalments", "loans")),
            *(F.max(name).alias(name) for name in ("inhabited", "avgsal")),
        )
        .filter(F.isnotnull("loans") & F.col("inhabited"))
        .select("district_id", _debt_service_ratio().alias("gds"))
    )
    return ratios.join(demographics, "district_id").select(
        "district_id",
        "gds",
        "urbanratio",
        ((F.col("un95") + F.col("un96")) / 2)
        .cast("decimal(17,6)")
        .alias("avgunemprate"),
    )


def point_in_time_debt_service(bank: Bank, demographics: DataFrame) -> DataFrame:
    """Compute the debt-service ratio of each loan's account district using only earlier loans."""
    loans = (
        filter_not_null(bank.loan, "date")
        .select("loan_id", "account_id", "date", "payments")
        .distinct()
    )
    district_loans = adaptive_skew_join(
        loans, account_districts(bank.account), "account_id"
    ).drop("account_id")
    measures = {"instalments": total("payments"), "loans": count_measure("payments")}
    prior_totals = totals_as_of(
        with_next_day_cutoff(district_loans), district_loans, "district_id", measures
    )
    return adaptive_skew_join(prior_totals, demographics, "district_id").select(
        "loan_id",
        "district_id",
        zero_if_null("loans").alias("earlier_loans"),
        _debt_service_ratio().alias("gds"),
    )


def account_districts(account: DataFrame) -> DataFrame:
    """Return the deduplicated mapping of accounts to branch districts."""
    return account.select("account_id", "district_id").distinct()


def _debt_service_ratio() -> Column:
    total_salary = F.col("loans") * F.col("avgsal").cast("decimal(10,0)")
    return rounded_ratio(F.col("instalments") * 100, total_salary * 100, 14, 2)
