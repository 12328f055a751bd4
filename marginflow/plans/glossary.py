"""Column descriptions for the published tables, used as catalog comments."""

from marginflow import rules
from marginflow.plans.lines.cogs import COMPONENT_TOTALS
from marginflow.plans.lines.waterfall import MEASURE_BY_DISCOUNT_TYPE

_VOLUME_KINDS = {
    "mktg": "Marketing volume, free goods included",
    "free_goods": "Volume given away",
    "financial": "Financial volume, without free goods",
}
_UNITS = {"pc": "physical cases", "fpc": "full physical cases", "uc": "unit cases"}
_HIERARCHY_TOTALS = {
    "total_fin_uc": "financial volume of the period",
    "salesgrp_fin_uc": "financial volume of the sales group",
    "total_mktg_uc": "marketing volume of the period",
    "salesgrp_mktg_uc": "marketing volume of the sales group",
    "tradegrp_mktg_uc": "marketing volume of the trade group",
    "gtmt_mktg_uc": "marketing volume of the business type",
}
_COMPONENT_MEASURES = {
    "std_cost": "Standard cost",
    "mix": "Share of the period's standard cost",
    "uv": "Usage variance",
    "ppv": "Purchase price variance",
    "srmv": "Revaluation variance",
    "absorption": "Absorption and tolling variance",
    "brand_adj": "Share of the brand's price adjustment",
    "cogs": "Actual cost",
    "cogs_rate": "Actual cost per physical case",
}
_LOGISTICS_PARTS = {
    "std": "at the rate card",
    "total": "as a share of the period's ledger pool",
    "under_over": "from the ledger less that at the rate card",
}

GLOSSARY = {
    # Keys and dimensions
    "fisc_year": "Fiscal year",
    "fisc_per": "Fiscal period as YYYYPPP",
    "posting_date": "Day on which the line was posted",
    "customer": "Billed customer; for equipment cost also a sales group or pseudo-customer",
    "ship_to": "Outlet that received the goods",
    "material": "Material number",
    "material_type": "Finished or traded goods",
    "major_brand": "Brand of the material",
    "plant": "Delivering plant",
    "ref_docnum": "Billing document",
    "sales_docnum": "Sales document",
    "sales_itemnum": "Item of the sales document",
    "sales_doc_type": "Sale, return or free goods",
    "bus_type_ext": "Business type, the top level of the sales hierarchy",
    "trade_grp": "Trade group, the middle level of the sales hierarchy",
    "sales_grp": "Sales group, the lowest level of the sales hierarchy",
    "level": "0 for the company, 1 business type, 2 trade group, 3 sales group",
    "source": "A billing line, or the origin of an adjustment row",
    "line_id": "Smallest record of the billing line; null on adjustment rows",
    # Ledger
    "gl_account": "Ledger account",
    "cost_center": "Cost center",
    "profit_center": "Profit center",
    "func_area": "Functional area as posted",
    "assigned_fa": "Functional area as posted, else as the unit class implies",
    "new_pl": "Unit class of the profit center",
    "class_per_bi": "Statement class of the account, as in the account sheet",
    "classification_int": "Expense class of the account",
    "fs_hierarchy_1": "Statement class, from the account or its functional area",
    "function": "Business function that bears the amount",
    "operating_unit": "Unit class under which the amount is reported",
    "fs_items": "Line of the ledger statement",
    "cdo": "Whether this is cooler and vending cost: yes or no",
    "debit": "Sum of debits",
    "credit": "Sum of credits",
    "balance": "Debits less credits, so costs are positive",
    # Volumes and shares
    **{
        f"{volume_type}_vol_{unit}": f"{description}, in {unit_label}"
        for volume_type, description in _VOLUME_KINDS.items()
        for unit, unit_label in _UNITS.items()
    },
    **{
        name: f"Total {description}, in unit cases"
        for name, description in _HIERARCHY_TOTALS.items()
    },
    **{
        f"mix_{name}": f"Share of the {description}"
        for name, description in _HIERARCHY_TOTALS.items()
    },
    "marketing_vol_uc": "Marketing volume, free goods included, in unit cases",
    "mix_total_uc": "Share of the financial volume of the period",
    "mix_marketing_uc": "Share of the marketing volume of the period",
    "mix_cust_total_uc": "Share of the financial volume of the customer",
    "mix_mat_total_uc": "Share of the financial volume of the material",
    "mix_cust_total_marketing_uc": "Share of the marketing volume of the customer",
    "mix_mat_total_marketing_uc": "Share of the marketing volume of the material",
    "mktg_vol_uc_ytd": "Marketing volume of the year to date, in unit cases",
    "total_brand_qty_uc_ytd": "Year-to-date volume of the brand, in unit cases",
    "mix_brand_uc_ytd": "Share of the year-to-date volume of the brand",
    "line_vol_mix": "Share of the line in the volume of its period, customer and material",
    # Material cost
    **{
        f"{measure}_{component}": f"{description} of {component}"
        for component in rules.COST_COMPONENTS
        for measure, description in _COMPONENT_MEASURES.items()
    },
    "std_total_cogs": "Standard cost without concentrate, management fee and haulage",
    "uv_total_cogs": "Usage variance of all components",
    "ppv_total_cogs": "Purchase price variance of all components",
    "srmv_total_cogs": "Revaluation variance of all components",
    "total_absorption": "Absorption and tolling variance of all components",
    "total_variances": "Usage, purchase price and revaluation variance plus brand adjustment",
    "total_cogs_over_under": "Actual less standard cost",
    "total_cogs_over_under_rate": "Actual less standard cost, per physical case",
    "total_cogs": "Cost of goods sold",
    "cogs_rate_total_cogs": "Cost of goods sold per physical case",
    # Equipment
    "object_type_group": "Vending or Not Vending",
    "status_group_1": "In Trade or Not In Trade",
    "equipment_count": "Machines borne, with fractions of shared ones",
    "cdo_cost": "Equipment cost borne",
    # Revenue
    "net_share": "Billed revenue without excise",
    "excise_from_copa": "Billed excise",
    "base_price_adj": "Billed adjustment of the base price, net of tax",
    "revenue_adj": "Manual adjustment of gross revenue",
    "ipp_discount": "Uploaded adjustment of the base price",
    "base_price_excl_excise": "Revenue at base price, without excise",
    "base_price": "Revenue at base price, with excise and manual adjustments",
    "base_price_adj_w_ipp": "Billed and uploaded adjustments of the base price",
    "gross_revenue": "Revenue before discounts",
    "gross_wholesale_price": "Gross revenue with value-added tax",
    "fixed_disc_oninv": "Fixed discount on the invoice",
    "variable_disc_oninv": "Variable discount on the invoice",
    "pickup_disc_oninv": "Pick-up discount on the invoice",
    "promo_disc_oninv": "Promotion on the invoice",
    "total_disc_oninv": "All discounts on the invoice",
    **{
        MEASURE_BY_DISCOUNT_TYPE[name]: f"Off the invoice: {label}"
        for name, label in rules.DISCOUNT_TYPES.items()
    },
    "dfr_ctm": "Off the invoice: discounts booked only in the ledger",
    "dfr_sales_curve": "Off the invoice: phasing of discounts over the year",
    "dfr_from_rms": "Rebates of the billing document, in their own sign",
    "dfr_memos": "Credit and debit memos, for information",
    "total_disc_offinv": "All discounts off the invoice",
    "total_discounts": "All discounts",
    "nsr_after_curve": "Net sales revenue after the sales curve",
    "nsr_before_curve": "Net sales revenue before the sales curve",
    "ipp_equip_rental": "Surcharge billed for equipment",
    "ipp_freight_charge": "Surcharge billed for fuel",
    "other_rev": "Other revenue in the ledger",
    "other_rev_cust": "Surcharges billed to customers",
    "other_rev_non_cust": "Other revenue less surcharges; meaningful when summed per period",
    "revenue_after_curve": "Net sales and other revenue, after the sales curve",
    "revenue_before_curve": "Net sales and other revenue, before the sales curve",
    "misc_revenue": "Miscellaneous revenue in the ledger, for information",
    "discounts_not_used": "Unused discounts in the ledger, for information",
    # Cost and margin
    "cogs_conctr_licensed": "Concentrate cost on the record, licensed brands",
    "cogs_conctr_other": "Concentrate cost on the record, other brands",
    "excise_tax_std": "Excise at the standard rate",
    "commodities_std_cost": "Ingredients and packaging at the standard rate",
    "conversion_std_cost": "Conversion cost at the standard rate",
    "cogs_under_over": "Share of the material's actual less standard cost",
    "nka_discount": "Key account terms deducted from the older incidence base",
    "nsr_base_incidence": "Revenue on which the price of concentrate is charged",
    "cogs_concentrate": "Concentrate, priced per case or as a share of revenue",
    **{
        name: f"Cost of {component} at its actual rate"
        for component, name in COMPONENT_TOTALS.items()
    },
    "cogs_concentrate_total": "Concentrate with its variances",
    "cogs_packaging_materials_total": "Packaging at actual rates",
    "cogs_commodities_total": "Ingredients and packaging at actual rates",
    "cogs_variable_total": "Variable conversion cost at actual rates",
    "cogs_fixed_total": "Fixed conversion cost at actual rates",
    "cogs_conversion_cost_total": "Conversion cost at actual rates",
    "total_cogs_portfolio": "Cost of goods sold at actual component rates, with haulage",
    **{
        f"{activity}_{suffix}": f"{activity.capitalize()} cost {description}"
        for activity in ("haulage", "delivery", "warehouse")
        for suffix, description in _LOGISTICS_PARTS.items()
    },
    "logistics_opex": "Haulage, delivery and warehouse cost, each in its own sign",
    "fdm_after_curve": "Fully delivered margin after the sales curve",
    "fdm_before_curve": "Fully delivered margin before the sales curve",
    "tme": "Trade marketing expense",
    "tme_curve": "Phasing of trade marketing over the year",
    "tme_incl_curve": "Trade marketing expense with its phasing",
    "selling_expenses": "Commercial expenses other than equipment",
    "cold_drink_operations": "Cost of coolers and vending machines",
    **{
        name: f"Cost of the {label} function"
        for name, label in rules.CORPORATE_FUNCTIONS.items()
    },
    "other_subs": "Cost of other subsidiaries",
    "corporate_functions": "Cost of all corporate functions",
    "support_services": "Cost of corporate functions and other subsidiaries",
    "operating_profit": "Delivered margin less the overheads that the table allocates",
    # Long-format P&L and loss-making customers
    "profit_loss_item": "Name of the measure",
    "scenario": "Actual or planned figures",
    "profit_loss_component": "Section of the statement, for the items that have one",
    "volume": "Value of a volume item",
    "amount_lc": "Amount in local currency",
    "currency_lc": "Local currency",
    "amount_gc": "Amount in group currency, at the rate of the period's first day",
    "currency_gc": "Group currency",
    "written_by": "Job that owns the row and replaces it on a rerun",
    "gross_profit": "Gross revenue of the year to date",
    "negative_revenue": "X if revenue of the year to date is negative",
    "negative_gp": "X if gross profit of the year to date is negative",
    "negative_fdm": "X if delivered margin of the year to date is negative",
    "negative_op": "X if operating profit of the year to date is negative",
}
