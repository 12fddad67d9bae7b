"""Ready-to-run queries over a folder of landed tables.

Every function takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet`` (statement_lines, amount_lines, accounts, the four rule
tables, category_labels) and returns a DataFrame.  Ledger queries build the
ledger from the raw lines with the base rule set; jobs that store tables
write under the session's checkpoint directory (shared storage on a
cluster).  Report parameters are the example values a monthly review uses;
call the operators directly for other values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import (
    approx, budget, coverage, forecast, labels, landing, ranking, recurring, rule_review, schedule, summaries,
)
from spendlens.operators import filters as flt
from spendlens.operators import ledger as led
from spendlens.operators.rulesets import resolve_rule_sets
from spendlens.plans import jobs, reports
from spendlens.rules import BASE, load_rule_set, load_rule_sets, read_rule_tables
from spendlens.sources.csv import scan_raw_statements
from spendlens.sources.csv import write_statements as write_csv
from spendlens.sources.statements import read_table, read_unified
from spendlens.sources.statements import unify_statement_layouts as unify_layouts
from spendlens.sources.stored import publish
from spendlens.workspace import checkpoint_dir, new_run_folder

ACCOUNT = ["account_key"]


def rules_of(spark: SparkSession, root: str, name: str = BASE):
    return load_rule_set(read_rule_tables(spark, root), name)


def ledger_of(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of the landed lines under ``root``, labelled with the base rules.

    It is planned from the raw tables, so a query only works out the labels it
    uses.  Reports over a stored ledger take that table instead; see
    ``jobs.build_ledger_job``.
    """
    return led.build_ledger(read_unified(spark, root), rules_of(spark, root))


def workspace(spark: SparkSession, name: str) -> str:
    """A folder for a job's stored output under the session's checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/spendlens/{name}"


# Unified lines and per-line labelling -------------------------------------------

def unify_statement_layouts(spark, root):
    return read_unified(spark, root)


def conform_amounts(spark, root):
    return led.conform_amounts(read_unified(spark, root)).select(
        "txn_seq", "debit_raw", "credit_raw", "debit", "credit"
    )


def parse_dates(spark, root):
    return led.parse_dates(read_unified(spark, root)).select("txn_seq", "date_raw", "txn_ts")


def classify_direction(spark, root):
    return led.classify_direction(led.conform_amounts(read_unified(spark, root))).select(
        "txn_seq", "debit", "credit", "txn_type"
    )


def categorize(spark, root):
    return led.categorize(read_unified(spark, root), rules_of(spark, root)).select(
        "txn_seq", "description", "category"
    )


def allocate(spark, root):
    rules = rules_of(spark, root)
    cats = led.categorize(read_unified(spark, root), rules).select("category").distinct()
    return led.allocate(cats, rules).select("category", "allocation")


def clean_descriptions(spark, root):
    return led.clean_descriptions(read_unified(spark, root)).select("txn_seq", "description", "cleaned")


def match_known_merchants(spark, root):
    cleaned = led.clean_descriptions(read_unified(spark, root))
    return led.match_known_merchants(cleaned, rules_of(spark, root)).select(
        "txn_seq", "cleaned", "known_merchant"
    )


def extract_merchants(spark, root):
    cleaned = led.clean_descriptions(read_unified(spark, root)).where(F.col("cleaned").isNotNull())
    return led.extract_merchants(cleaned).select("txn_seq", "cleaned", "extracted")


def normalize_merchants(spark, root):
    return led.normalize_merchants(read_unified(spark, root), rules_of(spark, root)).select(
        "txn_seq", "description", "merchant"
    )


def rejected_lines(spark, root):
    return led.rejected_lines(read_unified(spark, root))


def repeated_lines(spark, root):
    return landing.repeated_lines(read_unified(spark, root))


def statement_file_audit(spark, root):
    unified = read_unified(spark, root)
    return landing.statement_file_audit(unified, led.build_ledger(unified, rules_of(spark, root)))


def statement_gaps(spark, root):
    return coverage.statement_gaps(ledger_of(spark, root), read_table(spark, root, "accounts"))


def redact_columns(spark, root):
    return landing.redact_columns(read_table(spark, root, "statement_lines"))


def resolve_rule_sets_query(spark, root):
    return resolve_rule_sets(read_rule_tables(spark, root), read_table(spark, root, "accounts"))


# Stored ledger jobs ---------------------------------------------------------------

def build_ledger(spark, root):
    """Build, store and read back the ledger (rejected lines stored beside it)."""
    out = jobs.build_ledger_job(read_unified(spark, root), rules_of(spark, root), workspace(spark, "ledger"))
    return out["ledger"]


def per_account_rules_ledger(spark, root):
    """The ledger labelled with each account's chosen rule set, stored and read back."""
    sets = load_rule_sets(read_rule_tables(spark, root))
    df = led.build_ledger_by_rule_set(read_unified(spark, root), read_table(spark, root, "accounts"), sets)
    return jobs.store_table(df, workspace(spark, "ledger_by_rule_set"))


def compare_rule_sets(spark, root):
    """Spending per category under every rule set that has rules or that an account chose."""
    names = resolve_rule_sets_query(spark, root).select("rule_set").distinct()
    return jobs.compare_rule_sets(read_unified(spark, root), load_rule_sets(read_rule_tables(spark, root)), names)


def sanitize_statements(spark, root):
    return jobs.sanitize_statements(read_table(spark, root, "statement_lines"), workspace(spark, "sanitized"))


def write_statements(spark, root):
    """Store redacted lines as headed CSV in place of earlier ones and read them back as text."""
    place = workspace(spark, "statements_csv")
    run = new_run_folder(place)
    write_csv(landing.redact_columns(read_table(spark, root, "statement_lines")), run)
    publish(spark, place, run)
    return scan_raw_statements(spark, run, multi_line=True)


def ledger_by_month(spark, root):
    """Store the ledger by transaction month and open it as a later session would."""
    place = workspace(spark, "ledger_by_month")
    jobs.build_ledger_job(read_unified(spark, root), rules_of(spark, root), place)
    return jobs.open_ledger(spark, place)


def close_months(spark, root):
    """Publish the closed months in a store of its own and report what changed after closing."""
    place = new_run_folder(workspace(spark, "closed_months"))
    return jobs.close_months_job(read_unified(spark, root), rules_of(spark, root), place)


def apply_category_labels(spark, root):
    """The ledger corrected by the categories holders set by hand, stored and read back."""
    by_hand = read_table(spark, root, "category_labels")
    corrected = labels.apply_category_labels(ledger_of(spark, root), by_hand, rules_of(spark, root))
    return jobs.store_table(corrected, workspace(spark, "corrected_ledger"))


# Filters ------------------------------------------------------------------------

def spending_only(spark, root):
    return flt.spending_only(ledger_of(spark, root))


def filter_period(spark, root, start="2024-03-01 00:00:00", end="2024-06-30 00:00:00"):
    return flt.filter_period(ledger_of(spark, root), start, end)


def filter_category(spark, root, category="Dining"):
    return flt.filter_category(ledger_of(spark, root), category)


def filter_allocation(spark, root, allocation="needs"):
    return flt.filter_allocation(ledger_of(spark, root), allocation, rules_of(spark, root))


def search_descriptions(spark, root, pattern="coffee|caf[eé]"):
    return flt.search_descriptions(ledger_of(spark, root), pattern)


# Summaries ------------------------------------------------------------------------

def ledger_summary(spark, root):
    return summaries.ledger_summary(ledger_of(spark, root))


def ledger_summary_by_account(spark, root):
    return summaries.ledger_summary(ledger_of(spark, root), ACCOUNT)


def spending_categories(spark, root):
    return summaries.spending_categories(ledger_of(spark, root))


def spending_categories_by_account(spark, root):
    return summaries.spending_categories(ledger_of(spark, root), ACCOUNT)


def daily_spending(spark, root):
    return summaries.daily_spending(ledger_of(spark, root))


def daily_spending_by_account(spark, root):
    return summaries.daily_spending(ledger_of(spark, root), ACCOUNT)


def category_spending(spark, root):
    return summaries.category_spending(ledger_of(spark, root))


def category_share(spark, root):
    return summaries.category_share(ledger_of(spark, root))


def category_spending_by_account(spark, root):
    return summaries.category_share(ledger_of(spark, root), ACCOUNT)


def cash_flow_metrics(spark, root):
    return summaries.cash_flow_metrics(ledger_of(spark, root))


def cash_flow_by_account(spark, root):
    ledger = ledger_of(spark, root)
    flows = summaries.cash_flow_metrics(ledger, ACCOUNT)
    savings = recurring.potential_savings(ledger, ACCOUNT)
    return flows.join(savings, "account_key", "left").withColumn(
        "potential_savings",
        F.coalesce(F.col("potential_savings"), F.lit(0).cast("decimal(28,2)")),
    )


# Budget ---------------------------------------------------------------------------

def allocation_spending(spark, root):
    return budget.allocation_spending(ledger_of(spark, root))


def allocation_spending_by_account(spark, root):
    return budget.allocation_spending(ledger_of(spark, root), ACCOUNT)


def budget_vs_actual(spark, root):
    out = budget.budget_vs_actual(ledger_of(spark, root), rules_of(spark, root))
    return out.select("position", "allocation", "target_pct", "spent", "actual_pct").orderBy("position")


def budget_variance(spark, root):
    return budget.budget_variance(ledger_of(spark, root), rules_of(spark, root)).orderBy("position")


def budget_variance_by_account(spark, root):
    return budget.budget_variance(ledger_of(spark, root), rules_of(spark, root), ACCOUNT)


def monthly_budget_variance_by_account(spark, root):
    ledger = ledger_of(spark, root).withColumn("month", F.trunc("txn_ts", "month"))
    return budget.budget_variance(ledger, rules_of(spark, root), ["account_key", "month"])


# Recurring charges --------------------------------------------------------------

def merchant_profile(spark, root):
    return recurring.merchant_profile(ledger_of(spark, root))


def merchant_profile_by_account(spark, root):
    return recurring.merchant_profile(ledger_of(spark, root), ACCOUNT)


def recurring_charges(spark, root):
    return recurring.recurring_charges(ledger_of(spark, root))


def recurring_charges_by_account(spark, root):
    return recurring.recurring_charges(ledger_of(spark, root), ACCOUNT)


def potential_savings(spark, root):
    return recurring.potential_savings(ledger_of(spark, root))


def top_recurring(spark, root):
    return recurring.top_recurring(ledger_of(spark, root))


def ledger_with_cards(spark, root):
    """The ledger of all lines, card charges included, where most subscriptions are paid."""
    cards = unify_layouts(read_table(spark, root, "card_lines"))
    return led.build_ledger(read_unified(spark, root).unionByName(cards), rules_of(spark, root))


def recurring_charge_schedule(spark, root):
    return schedule.recurring_charge_schedule(ledger_with_cards(spark, root))


def subscription_costs(spark, root):
    return schedule.subscription_costs(ledger_with_cards(spark, root))


def forecast_monthly_spending(spark, root, first=date(2024, 7, 1), coming=date(2025, 1, 1)):
    return forecast.forecast_monthly_spending(ledger_of(spark, root), first, coming)


# Ranking --------------------------------------------------------------------------

def _top_with_merchants(spark, root, by=()):
    """The largest transactions; merchants are only worked out for these."""
    top = ranking.top_transactions(ledger_of(spark, root).drop("merchant"), by=by)
    return led.normalize_merchants(top, rules_of(spark, root))


def top_transactions(spark, root):
    return _top_with_merchants(spark, root).select(
        "rank", "txn_seq", "account_key", "txn_ts", "description", "merchant", "category",
        "allocation", "debit",
    )


def top_transactions_by_account(spark, root):
    return _top_with_merchants(spark, root, ACCOUNT).select(
        "account_key", "rank", "txn_seq", "txn_ts", "description", "merchant", "category", "debit"
    )


def debit_rank(spark, root):
    return ranking.debit_rank(ledger_of(spark, root))


def debit_rank_by_account(spark, root):
    return ranking.debit_rank(ledger_of(spark, root), ACCOUNT)


# Reports --------------------------------------------------------------------------

REPORT_PERIOD = ("2024-01-01 00:00:00", "2024-12-31 00:00:00")


def spending_report(spark, root):
    out = reports.spending_report(
        ledger_of(spark, root), rules_of(spark, root), *REPORT_PERIOD, category="All", allocation="needs"
    )
    return out["stacked"]


def spending_report_by_account(spark, root):
    out = reports.spending_report(
        ledger_of(spark, root), rules_of(spark, root), *REPORT_PERIOD, category="All",
        allocation="needs", by=ACCOUNT,
    )
    return out["stacked"]


def transactions_report(spark, root):
    return reports.transactions_report(
        ledger_of(spark, root), "2023-01-01 00:00:00", "2024-12-31 00:00:00",
        category="Dining", allocation="All", pattern="coffee", k=10,
    )


def transactions_report_by_account(spark, root):
    return reports.transactions_report(
        ledger_of(spark, root), "2023-01-01 00:00:00", "2024-12-31 00:00:00",
        category="Dining", allocation="All", pattern="coffee", k=10, by=ACCOUNT,
    )


# Reviewing the rules --------------------------------------------------------------

def rule_keyword_audit(spark, root):
    return rule_review.rule_keyword_audit(ledger_of(spark, root), read_table(spark, root, "category_keywords"))


def suggest_known_merchants(spark, root):
    return rule_review.suggest_known_merchants(ledger_of(spark, root), rules_of(spark, root))


# Labels and sketches -------------------------------------------------------------

def latest_category_labels(spark, root):
    return labels.latest_category_labels(read_table(spark, root, "category_labels"))


def rule_agreement_with_labels(spark, root):
    return labels.rule_agreement_with_labels(ledger_of(spark, root), read_table(spark, root, "category_labels"))


def predict_uncategorized(spark, root):
    labelled = read_table(spark, root, "category_labels")
    return jobs.predict_categories_job(ledger_of(spark, root), labelled, workspace(spark, "predictions"))["predictions"]


def approx_debit_quantiles(spark, root):
    return approx.approx_debit_quantiles(ledger_of(spark, root))


def approx_distinct_merchants_by_account(spark, root):
    return approx.approx_distinct_merchants(ledger_of(spark, root))


def approx_frequent_merchants(spark, root):
    return approx.approx_frequent_merchants(ledger_of(spark, root))
