"""Intermediate results of a pipeline run and their upstream dependencies."""

from collections.abc import Callable, Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marginflow.concurrency import once, run_concurrently
from marginflow.functions.periods import ALL_PERIODS, PeriodRange
from marginflow.operators.columns import (
    derive_columns,
    select_by_name,
    aggregate_by,
    sums,
)
from marginflow.operators.placement import TASK_COL, Placement
from marginflow.operators.pruning import DocumentScope
from marginflow.operators.skew import HotGroups
from marginflow.plans.costing import standard, variances
from marginflow.plans.equipment import allocation as equipment
from marginflow.plans.ledger import balances, pools
from marginflow.plans.lines import (
    allocated,
    cogs,
    discounts,
    fact,
    logistics,
    overheads,
    volumes,
)
from marginflow.plans.pricing import conditions
from marginflow.plans.reporting import currency, long_form, management, performance
from marginflow.plans.tables import PUBLISHED_TABLES
from marginflow.plans.volume import budget, mix
from marginflow.sources.inputs import Inputs
from marginflow.sources.scratch import stage
from marginflow.sources.warehouse import Warehouse

# Large tables that are scanned only once per run, so staging them is not worth the cost.
_SINGLE_READ_TABLES = (
    "vol_mix_customer_material",
    "vol_mix_sales_hierarchy",
    "equipment_cost_allocation",
)
# Staged copies are clustered by period like the published tables; the long P&L relies on this.
_FACT_TABLES = ("line_fact", "line_fact_allocated")


class Books:
    """Builds the results of one pipeline run for the periods of its inputs.

    Methods named after a published table compute that table's rows. Downstream results access it
    through `written`, which reads from the warehouse if one is configured and otherwise computes
    the table on demand, so any report can run directly from the input tables.
    """

    def __init__(self, inputs: Inputs, warehouse: Warehouse | None = None):
        self.inputs = inputs
        self.warehouse = warehouse
        self.spark = inputs.spark
        self._stand_ins: dict[str, DataFrame] = {}
        self._locks = {table: Lock() for table in PUBLISHED_TABLES}

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, periods: PeriodRange = ALL_PERIODS
    ) -> "Books":
        """Create an instance backed only by the input tables in a folder, with no warehouse."""
        return cls(Inputs(spark, folder, periods))

    def over(self, periods: PeriodRange) -> "Books":
        """Return an instance scoped to the given periods."""
        if periods == self.inputs.periods:
            return self
        return Books(self.inputs.over(periods), self.warehouse)

    def written(self, table: str, *columns: str) -> DataFrame:
        """Return the given columns (all by default) of a published table for the run's periods."""
        columns = columns or PUBLISHED_TABLES[table].schema.names
        if self.warehouse is None:
            return select_by_name(self._stand_in(table, columns), *columns)
        # A partition filter makes Spark list the files, which gives it size statistics.
        df = (
            self.warehouse.existing_table(PUBLISHED_TABLES[table])
            .read()
            .filter("fisc_per IS NOT NULL")
        )
        return select_by_name(self.inputs.periods.select(df), *columns)

    def _stand_in(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Compute and memoize a table's requested columns, recomputing if any are missing."""
        with self._locks[table]:
            cached_df = self._stand_ins.get(table)
            if cached_df is None or not set(columns) <= set(cached_df.columns):
                compute = getattr(self, table)
                df = select_by_name(
                    compute(by_period=True) if table in _FACT_TABLES else compute(),
                    *columns
                )
                self._stand_ins[table] = (
                    df if table in _SINGLE_READ_TABLES else stage(df, table)
                )
            return self._stand_ins[table]

    def gather(self, *funcs: Callable[[], Any]) -> list[Any]:
        """Run the callables concurrently and return their results."""
        return run_concurrently(self.spark, *funcs)

    # Ledger

    @once
    def postings(self) -> DataFrame:
        """Prune postings to those that may match a document header in the run."""
        inputs = self.inputs
        if inputs.periods == ALL_PERIODS:
            return inputs.postings
        return DocumentScope.of(inputs.headers, "acc_docnum").select(
            inputs.postings, "acc_docnum"
        )

    def valid_postings(self) -> DataFrame:
        """Return the postings in scope for the company's P&L."""
        return balances.valid_postings(self.inputs.headers, self.postings())

    def gl_balances(self) -> DataFrame:
        """Build classified balances for both ledgers."""
        ledger_balances = balances.pivot_ledger_balances(self.valid_postings())
        return balances.build_classified_balances(ledger_balances, self.inputs.sheets)

    @once
    def period_pools(self) -> DataFrame:
        """Aggregate discounts, other revenue, delivery and warehouse cost per period."""
        return pools.period_pools(self.written("gl_balances"))

    def component_totals(self) -> DataFrame:
        """Aggregate miscellaneous revenue and unused discounts per period."""
        return pools.component_totals(
            self.inputs.headers, self.postings(), self.inputs.sheets
        )

    @once
    def haulage_pool(self) -> DataFrame:
        """Aggregate haulage and primary transport cost per period."""
        return pools.haulage_pool(self.inputs.headers, self.postings())

    def marketing_pools(self) -> DataFrame:
        """Aggregate trade marketing expense and curve amounts per business type."""
        return pools.marketing_pools(self.written("gl_balances"), self.inputs.sheets)

    def selling_pools(self) -> DataFrame:
        """Aggregate selling expenses per sales hierarchy node."""
        return pools.selling_pools(self.written("gl_balances"), self.inputs.sheets)

    def support_pools(self) -> DataFrame:
        """Aggregate the cost of each support service per period."""
        return pools.support_pools(self.written("gl_balances"), self.inputs.sheets)

    # Volume and product cost

    @once
    def costs(self) -> DataFrame:
        """Return each material's conversion factors and cost rates as of each period end."""
        costs = standard.costs_at_period_end(
            self.inputs.cost_versions, self.inputs.calendar
        )
        return stage(costs, "standard-costs")

    def cost_coverage_problems(self) -> DataFrame:
        """Find sold materials with missing or overlapping standard costs."""
        inputs = self.inputs
        return standard.find_coverage_issues(
            inputs.records, inputs.cost_versions, inputs.calendar
        )

    @once
    def cell_totals(self) -> DataFrame:
        """Aggregate records per cell as the shared input to both mixes and the cell lists."""
        return stage(mix.cell_totals(self.inputs.records), "cell-totals")

    def vol_mix_customer_material(self) -> DataFrame:
        """Compute volume shares within period, customer and material."""
        cells, costs, placement = self.gather(
            self.cell_totals, self.costs, self.cell_placement
        )
        return mix.compute_customer_material_mix(cells, costs, placement)

    def vol_mix_sales_hierarchy(self) -> DataFrame:
        """Compute volume shares within each level of the sales hierarchy."""
        cells, costs, placement = self.gather(
            self.cell_totals, self.costs, self.cell_placement
        )
        return mix.compute_sales_hierarchy_mix(
            cells, self.inputs.outlets, costs, placement
        )

    @once
    def case_totals(self) -> DataFrame:
        """Pre-aggregate case volume from the start of the year for the material and plant jobs.

        Three jobs read this small aggregate instead of the raw records, sharing a single scan.
        """
        records = self.inputs.over(self.inputs.periods.from_year_start()).records
        keys = ["fisc_per", "material", "material_type", "plant", "sales_doc_type"]
        return stage(
            aggregate_by(records, keys, **sums("physical_case_qty")), "case-totals"
        )

    def vol_mix_brand_ytd(self) -> DataFrame:
        """Compute year-to-date brand shares, regardless of the run's first period."""
        cases, costs = self.gather(self.case_totals, self.costs)
        return self.inputs.periods.select(
            mix.compute_brand_mix_ytd(cases, self.inputs.materials, costs)
        )

    def budget_mix(self) -> DataFrame:
        """Compute each sales group's budget shares."""
        return budget.budget_mix(self.inputs.feeds, self.inputs.outlets)

    def material_costs(self) -> DataFrame:
        """Compute actual cost per material, with an array of cost components."""
        material_volumes = variances.material_volumes(
            self.inputs.periods.select(self.case_totals())
        )
        material_volumes, brand_mix = self.gather(
            lambda: stage(material_volumes, "material-volumes"),
            lambda: self.written("vol_mix_brand_ytd"),
        )
        return variances.material_costs(
            material_volumes, self.costs(), self.inputs.feeds, brand_mix
        )

    def component_costs(self) -> DataFrame:
        """Return actual cost in long format, with one row per component."""
        return variances.unpivot_components(self.material_costs())

    def vol_mix_material(self) -> DataFrame:
        """Return actual cost in wide format, with columns for each component."""
        return derive_columns(
            self.material_costs(), **variances.build_component_exprs()
        ).drop("components")

    def material_rates(self, *columns: str) -> DataFrame:
        """Select material cost columns, staged separately to be small enough to broadcast."""
        df = self.written("vol_mix_material", *columns)
        return df if self.warehouse is None else stage(df, "material-rates")

    # Equipment

    @once
    def piece_counts(self) -> DataFrame:
        """Count machines per type, status, outlet and cost center."""
        return stage(equipment.piece_counts(self.inputs.equipment), "piece-counts")

    def equipment_pools(self) -> DataFrame:
        """Aggregate equipment cost per cost center and type."""
        return equipment.build_cost_pools(
            self.written("gl_balances"), self.inputs.sheets
        )

    def equipment_rates(self) -> DataFrame:
        """Compute the cost per machine."""
        return equipment.compute_unit_rates(
            *self.gather(self.equipment_pools, self.piece_counts)
        )

    def equipment_cost_allocation(self) -> DataFrame:
        """Allocate machine counts and costs per cost receiver, type and status."""
        rates = stage(self.equipment_rates(), "equipment-rates")
        shares = budget.compute_budget_shares(self.budget_mix())
        return equipment.allocate_equipment_costs(
            self.piece_counts(), rates, shares, self.inputs.sheets
        )

    def equipment_cost_per_customer(self) -> DataFrame:
        """Aggregate allocated equipment cost per customer."""
        return equipment.aggregate_cost_by_customer(
            self.written("equipment_cost_allocation")
        )

    def equipment_reconciliation(self, allocation: DataFrame) -> DataFrame:
        """Reconcile an allocation to the ledger and the equipment list."""
        return equipment.reconcile_allocation(
            allocation, self.equipment_pools(), self.piece_counts()
        )

    # Price conditions

    def billing_documents(self) -> tuple[DataFrame, DataFrame]:
        """Return items and conditions for the documents billed or referenced in the run.

        Documents are filtered by number only, so late-arriving conditions are included and a
        line gets its rebates even if the document's items fall in another period.
        """
        inputs = self.inputs
        if inputs.periods == ALL_PERIODS:
            return inputs.billing_items, inputs.conditions
        docnum_col = "bill_docnum"
        all_items = inputs.over(ALL_PERIODS).billing_items
        referenced_docs = inputs.records.select("ref_docnum")
        scope = DocumentScope.of(
            inputs.billing_items.select(docnum_col).union(referenced_docs), docnum_col
        )
        return scope.select(all_items, docnum_col), scope.select(
            inputs.conditions, docnum_col
        )

    @once
    def item_amounts(self) -> DataFrame:
        """Aggregate all condition types per billing item, scanning conditions once per run."""
        return stage(conditions.item_amounts(*self.billing_documents()), "item-amounts")

    def invoice_totals(self) -> DataFrame:
        """Aggregate on-invoice amounts per document or item."""
        return conditions.invoice_totals(
            self.inputs.periods.select(self.item_amounts())
        )

    def rebates(self) -> DataFrame:
        """Aggregate rebates per document and material."""
        return conditions.rebates(self.item_amounts())

    def memos(self) -> DataFrame:
        """Aggregate billed memos per customer."""
        return conditions.aggregate_billed_memos(
            self.inputs.periods.select(self.item_amounts())
        )

    # Billing lines

    @once
    def lines(self) -> DataFrame:
        """Build the base billing lines, before enrichment."""
        return volumes.build_billing_lines(self.inputs.records)

    @once
    def hot_cells(self) -> HotGroups:
        """Find skewed cells with too many lines for one task."""
        return volumes.hot_cells(self.cell_totals())

    @once
    def cell_placement(self) -> Placement:
        """Return the cell-to-partition assignment used to build billing lines."""
        return volumes.cell_placement(self.cell_totals())

    def with_volumes(self, lines: DataFrame, *cell_amounts: DataFrame) -> DataFrame:
        """Enrich each line with its volumes, its share of the cell and the cell-level amounts."""
        costs, hot_cells = self.gather(self.costs, self.hot_cells)
        return volumes.with_volumes(lines, costs, hot_cells, cell_amounts, self.lines())

    def billed_cells(self) -> DataFrame:
        """Return the cells that have billing lines."""
        return volumes.billed_cells(self.cell_totals())

    def key_account_cells(self) -> DataFrame:
        """Return the cells whose concentrate is charged under key account terms."""
        return cogs.key_account_cells(self.billed_cells(), self.inputs.outlets)

    @once
    def rate_cards(self) -> DataFrame:
        """Return logistics rates for the years covered by the run."""
        sheets = self.inputs.periods.select_years(self.inputs.sheets)
        return logistics.rate_cards(sheets, self.inputs.materials)

    def logistics_pools(self) -> DataFrame:
        """Build the haulage, delivery and warehouse cost pools from the ledger."""
        return logistics.build_activity_pools(self.haulage_pool(), self.period_pools())

    @once
    def logistics_factors(self) -> DataFrame:
        """Compute the ratio of ledger cost to rate-card cost per period and activity."""
        cases, activity_pools = self.gather(self.case_totals, self.logistics_pools)
        cases = self.inputs.periods.select(cases)
        return stage(
            logistics.cost_factors(cases, self.rate_cards(), activity_pools),
            "cost-factors",
        )

    def with_logistics(self, lines: DataFrame) -> DataFrame:
        """Add haulage, delivery and warehouse cost to billing lines."""
        return logistics.with_logistics(
            lines, self.rate_cards(), self.logistics_factors()
        )

    def marketing_charges(self) -> DataFrame:
        """Convert trade marketing pools to sales hierarchy charges."""
        return overheads.marketing_charges(self.marketing_pools())

    def selling_charges(self) -> DataFrame:
        """Convert selling expense pools to sales hierarchy charges."""
        return overheads.selling_charges(self.selling_pools())

    def support_charges(self) -> DataFrame:
        """Convert support service pools to sales group charges."""
        shares = budget.compute_budget_shares(self.budget_mix())
        return overheads.support_charges(self.support_pools(), shares)

    def cascade(self, *charge_builders: Callable[[], DataFrame]) -> DataFrame:
        """Allocate the charges from the given builders to cells."""
        hierarchy_mix, charges = self.gather(
            lambda: self.written(
                "vol_mix_sales_hierarchy", *overheads.ALLOCATION_REQUIRED_COLUMNS
            ),
            lambda: stage(
                overheads.combine_charges(*(build() for build in charge_builders)),
                "charges",
            ),
        )
        return overheads.cascade(hierarchy_mix, charges)

    def lines_bearing(self, *charge_builders: Callable[[], DataFrame]) -> DataFrame:
        """Allocate the charges from the given builders to billing lines."""
        cells, _ = self.gather(lambda: self.cascade(*charge_builders), self.hot_cells)
        amount_cols = [name for name in cells.columns if name not in mix.CELL_KEY]
        return derive_columns(
            self.with_volumes(self.lines(), cells),
            **volumes.build_line_share_exprs(*amount_cols)
        )

    def cell_discounts(self) -> DataFrame:
        """Compute per-cell discounts that are not tied to a billing document."""
        mix_cols = (*mix.CELL_KEY, "mix_total_uc", "mix_cust_total_uc")
        period_pools, customer_mix, memos = self.gather(
            lambda: stage(self.period_pools(), "period-pools"),
            lambda: self.written("vol_mix_customer_material", *mix_cols),
            self.memos,
        )
        return discounts.cell_discounts(
            self.inputs.feeds, memos, period_pools, customer_mix
        )

    def line_fact(self, by_period: bool = False) -> DataFrame:
        """Build the fact table with all measures per billing line, plus adjustment rows."""
        return fact.line_fact(
            self, by_period and not self.inputs.periods.is_single
        ).drop(TASK_COL)

    def line_fact_allocated(self, by_period: bool = False) -> DataFrame:
        """Build the fact table with uploaded discounts and support cost also allocated to lines."""
        by_period = by_period and not self.inputs.periods.is_single
        return allocated.build_allocated_fact(self, by_period).drop(TASK_COL)

    def fact_versions(self) -> tuple[DataFrame, DataFrame]:
        """Return keys and measures of the standard and allocated fact tables, co-partitioned."""
        standard_fact, allocated_fact = self.gather(
            lambda: fact.line_fact(self), lambda: allocated.build_allocated_fact(self)
        )
        return (
            select_by_name(
                standard_fact, *fact.FACT_KEY, *fact.STATEMENT_MEASURES, TASK_COL
            ),
            select_by_name(
                allocated_fact, *fact.FACT_KEY, *allocated.ALLOCATED_MEASURES, TASK_COL
            ),
        )

    def customer_fact(self, *columns: str) -> DataFrame:
        """Select period, customer and the given columns from the published line fact."""
        return self.written("line_fact", "fisc_per", "customer", *columns)

    # Reporting

    def exchange_rates(self) -> DataFrame:
        """Return the group currency exchange rate for each period."""
        return currency.get_period_exchange_rates(
            self.inputs.sheets, self.inputs.calendar
        )

    def pnl_long(self, items: Sequence[str] = long_form.DEFAULT_ITEMS) -> DataFrame:
        """Unpivot the selected measures of the published line fact into rows."""
        wide_df = self.written("line_fact", *fact.FACT_KEY, *items)
        return long_form.unpivot_fact(wide_df, self.exchange_rates(), items)

    def equipment_pnl_rows(self) -> DataFrame:
        """Build the equipment cost rows of the long-format P&L."""
        return long_form.build_equipment_rows(
            self.equipment_cost_per_customer(), self.exchange_rates()
        )

    def customer_year_to_date(self) -> DataFrame:
        """Compute year-to-date measures per customer for each of the run's periods."""
        ytd_books = self.over(self.inputs.periods.from_year_start())
        calendar = self.inputs.calendar
        all_records = self.inputs.over(ALL_PERIODS).records
        fact_df, periods = self.gather(
            lambda: ytd_books.customer_fact(*performance.MONITORED_MEASURES.values()),
            lambda: performance.get_billed_periods(
                calendar, all_records, self.inputs.periods
            ),
        )
        return performance.customer_year_to_date(fact_df, periods)

    def negative_customer_performance(self) -> DataFrame:
        """Find customers with a negative year-to-date measure."""
        return performance.filter_negative_performance(self.customer_year_to_date())

    def management_statement(self) -> DataFrame:
        """Build the management statement for all periods, regardless of which the run updated."""
        fact_df = self.over(ALL_PERIODS).customer_fact(*management.MEASURES)
        return management.build_hierarchy_statement(fact_df, self.inputs.outlets)
