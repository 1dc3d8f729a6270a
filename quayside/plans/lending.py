"""Reports on the library's lending, from tables in which every reference holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.casts import try_date
from quayside.plans.valid_rows import published_tables
from quayside.sources.tables import read_table


def monthly_lending(tables: dict[str, DataFrame]) -> DataFrame:
    """Loans, returned loans and rental income per branch and month.

    Returns are reduced to one row per loan first.  Loans are then counted by clerk, book
    and month, so that few rows meet the employees and books.
    """
    returned = tables["return_status"].select("issued_id").distinct().withColumn("_back", F.lit(True))
    loans = tables["issued_status"].join(returned, "issued_id", "left").groupBy(
        F.trunc("issued_date", "month").alias("month"), F.col("issued_emp_id").alias("emp_id"),
        F.col("issued_book_isbn").alias("isbn")).agg(
        F.count(F.lit(1)).alias("n"), F.count("_back").alias("back"))
    priced = (loans.join(tables["employees"].select("emp_id", "branch_id"), "emp_id", "left")
              .join(tables["books"].select("isbn", "rental_price"), "isbn", "left"))
    income = F.sum(F.coalesce(F.col("rental_price") * F.col("n"), F.lit(0)))
    return priced.groupBy("branch_id", "month").agg(
        F.sum("n").alias("n_loans"), F.sum("back").alias("n_returned"),
        income.cast("decimal(20,2)").alias("rental_income"))


def branch_monthly_lending(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, returned loans and rental income per branch and month."""
    return monthly_lending(published_tables(spark, folder, "monthly_lending"))


def never_returned(tables: dict[str, DataFrame], returns: DataFrame) -> DataFrame:
    """Published loans that no landed return names, with member and book."""
    loans = tables["issued_status"].join(returns.select("issued_id"), "issued_id", "left_anti")
    members = tables["members"].select("member_id", "member_name", "member_address")
    books = tables["books"].select("isbn", "book_title")
    return (loans.join(members, loans["issued_member_id"] == members["member_id"], "left")
            .join(books, loans["issued_book_isbn"] == books["isbn"], "left")
            .select("issued_id", "issued_date", "member_id", "member_name", "member_address", "isbn", "book_title"))


def outstanding_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans to follow up: no return names them, valid or not."""
    return never_returned(published_tables(spark, folder, "outstanding_loans"), read_table(spark, folder, "return_status"))


def peak_copies(tables: dict[str, DataFrame], returns: DataFrame) -> DataFrame:
    """The most copies of each book that were out on one day, and the first such day.

    A loan is out from its date to its first return on or after it, both days included;
    without any return it stays out.  Loans whose returns all lie before them are left
    out.  Returns are reduced to one row per loan, with their different dates, before loans
    meet them, so each loan is looked at once.  Each book's loans are summed per day before
    days are added up in order, so a book has a row per day at most, however often it is lent.
    """
    loans = tables["issued_status"].where("issued_date is not null and issued_book_isbn is not null").select(
        "issued_id", F.col("issued_book_isbn").alias("isbn"), "issued_date")
    dates = returns.groupBy("issued_id").agg(F.collect_set(try_date("return_date")).alias("dates"))
    back = F.array_min(F.filter("dates", lambda day: day >= F.col("issued_date")))
    periods = loans.join(dates, "issued_id", "left").withColumn("back", back).where("back is not null or dates is null")
    changes = F.array(*[F.struct(day.alias("day"), F.lit(change).alias("change"), F.lit(loan).alias("loan"))
                        for day, change, loan in ((F.col("issued_date"), 1, 1), (F.date_add("back", 1), -1, 0))])
    days = periods.select("isbn", F.inline(changes)).where("day is not null").groupBy("isbn", "day").agg(
        F.sum("change").alias("change"), F.sum("loan").alias("loans"))
    at_once = F.sum("change").over(Window.partitionBy("isbn").orderBy("day"))
    peaks = days.withColumn("out", at_once).groupBy("isbn").agg(
        F.sum("loans").alias("n_loans"), F.max("out").alias("peak_out"),
        F.max_by("day", F.struct("out", -F.datediff("day", F.lit("1970-01-01").cast("date")))).alias("peak_from"))
    return peaks.join(tables["books"].select("isbn", "book_title"), "isbn").select(
        "isbn", "book_title", "n_loans", "peak_out", "peak_from")


def peak_copies_out(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of each book were out at once at its peak, to plan purchases."""
    return peak_copies(published_tables(spark, folder, "peak_copies"), read_table(spark, folder, "return_status"))
