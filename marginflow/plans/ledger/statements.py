"""Financial statements built directly from the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import money_total
from marginflow.functions.periods import year_to_date_window
from marginflow.operators.columns import select_by_name, aggregate_by, sums
from marginflow.operators.hierarchy import find_ancestors
from marginflow.operators.joins import lookup_small
from marginflow.operators.running import sliced_running_totals
from marginflow.plans.ledger.balances import AMOUNTS
from marginflow.plans.ledger.mappings import with_mapping
from marginflow.sources.inputs import sheet


def build_period_statement(balances: DataFrame) -> DataFrame:
    """Return totals and year-to-date balances per period and statement line, numbered in order."""
    lines = aggregate_by(balances, ["fisc_per", "fs_items"], **sums(*AMOUNTS))
    lines = lines.withColumn(
        "balance_ytd", F.sum("balance").over(year_to_date_window("fs_items"))
    )
    numbered = sliced_running_totals(
        lines, [], ["fisc_per", "fs_items"], {"position": F.lit(1)}
    )
    columns = ("position", "fisc_per", "fs_items", *AMOUNTS, "balance_ytd")
    return select_by_name(numbered, *columns).orderBy("position")


def roll_up_statement_tree(postings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Roll up yearly leading-ledger totals to every node of the statement hierarchy.

    Postings are pre-aggregated by account, so only account totals are joined to ancestor nodes.
    """
    in_scope = (F.col("ledger") == rules.LEADING_LEDGER) & (
        F.col("comp_code") == rules.COMPANY_CODE
    )
    account_totals = aggregate_by(
        postings.filter(in_scope),
        ["fisc_year", "gl_account"],
        postings="count(*)",
        **sums("balance")
    )
    account_totals = with_mapping(account_totals, sheets, "gl_account", "parent_code")

    nodes = sheet(sheets, "pl_node").selectExpr(
        "code AS node", "parent_code AS parent", "description"
    )
    paths = find_ancestors(nodes.drop("description"))
    ancestors = paths.selectExpr("node AS parent_code", "ancestor AS node")
    totals = aggregate_by(
        lookup_small(account_totals, ancestors, ["parent_code"], "inner"),
        ["fisc_year", "node"],
        postings="sum(postings)",
        accounts="count(*)",
        balance=money_total("balance"),
    )
    totals = lookup_small(
        totals, aggregate_by(paths, ["node"], depth="max(distance)"), ["node"]
    )
    columns = (
        "fisc_year",
        "node",
        "description",
        "depth",
        "postings",
        "accounts",
        "balance",
    )
    return select_by_name(lookup_small(totals, nodes, ["node"]), *columns)
