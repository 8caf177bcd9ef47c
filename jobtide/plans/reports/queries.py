"""Queries that build dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import pay, reports
from jobtide.operators.balances import aggregate_current_totals
from jobtide.plans.dataset import MUNICIPALITIES, Dataset


def balance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly hires, dismissals and balance by region and state name."""
    dataset = Dataset(spark, data_dir)
    return reports.balance_by_state(dataset["movements"], dataset.sheet_dictionary())


def balance_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly balances for drill-down from the national to the municipality level."""
    return reports.geography_rollup(Dataset(spark, data_dir)["movements"])


def balance_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly balances by industry section, using both the movement's section and its occupation's."""
    dataset = Dataset(spark, data_dir)
    return reports.balance_by_industry(dataset["movements"], dataset.sheet_dictionary())


def top_occupations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten occupations by jobs gained and the top ten by jobs lost per state and year."""
    dataset = Dataset(spark, data_dir)
    return reports.top_occupations(dataset["movements"], dataset.sheet_dictionary())


def worker_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of yearly totals over sex, ethnic group, education level and age."""
    dataset = Dataset(spark, data_dir)
    return reports.worker_profile_cube(dataset["movements"], dataset.sheet_dictionary())


def dismissal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly dismissals by reason, with each reason's share."""
    dataset = Dataset(spark, data_dir)
    return reports.dismissal_reasons(dataset["movements"], dataset.sheet_dictionary())


def contract_form_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly on-call, part-time and apprentice hiring and mean weekly hours across both layouts."""
    return reports.contract_form_shares(Dataset(spark, data_dir).all_movements())


def municipality_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's monthly balance, year-to-date sum, rolling 12-month sum and year-over-year change."""
    monthly_df = aggregate_current_totals(
        Dataset(spark, data_dir)["movements"], *MUNICIPALITIES.keys
    )
    return reports.running_balance(monthly_df.dropna(), MUNICIPALITIES)


def late_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving records revise each month's balance after its initial publication."""
    return reports.late_report_revisions(Dataset(spark, data_dir)["movements"])


def hiring_salary_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median starting salary by year, occupation and sex."""
    dataset = Dataset(spark, data_dir)
    return pay.hiring_pay_by_occupation(
        dataset["movements"], dataset.sheet_dictionary()
    )


def entry_exit_salary_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the salaries of hired and dismissed workers by month and industry section."""
    return pay.entry_exit_pay(Dataset(spark, data_dir)["movements"])


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate starting salary percentiles per state and year across both layouts."""
    return pay.starting_pay_percentiles(Dataset(spark, data_dir).all_movements())


def approx_distinct_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct occupations among hires per municipality and year to measure labour market diversity."""
    return reports.occupation_breadth(Dataset(spark, data_dir).all_movements())


def approx_frequent_job_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (municipality, occupation) pairs that each account for at least 0.1% of all movements."""
    return reports.frequent_job_markets(Dataset(spark, data_dir)["movements"])
