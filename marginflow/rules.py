"""Accounting constants: business codes, cutover periods and fixed factors.

Every value must match the one used by the source systems and the finance team.
"""

# Material types, and materials that are billed but are not beverage sales.
FINISHED_GOODS = "ZFER"
EMPTIES = "ZEMP"
EXPORT_MATERIALS = ("109580",)
GAS_MATERIALS = ("101209", "101210", "109800")

# Sales document types.
STANDARD_SALE_DOC_TYPE = "ZOR"
FREE_GOODS_DOC_TYPES = ("YDME", "ZMKT")

# Customer markers and sales hierarchy levels, ordered from the top down.
INTERNAL_CUSTOMER_PREFIX = "899"
KEY_ACCOUNT_MARKER = "NKA"
SALES_HIERARCHY = ("bus_type_ext", "trade_grp", "sales_grp")
NOT_ASSIGNED = "xx"

# First effective period of each methodology change.
INCIDENCE_ON_NET_REVENUE_FROM = "2024001"
PRICE_VARIANCE_BY_SUPPORT_FROM = "2024001"
ITEM_LEVEL_CONDITIONS_FROM = "2024004"
BILLED_MEMOS_FROM = "2024012"

# Gross-to-net VAT ratio, and the flat discount applied to the legacy incidence base.
VAT_FACTOR = 1.12
FLAT_INCIDENCE_DISCOUNT = 0.093

# Posting status of billing items, and price condition types.
POSTED_STATUS = "C"
BASE_PRICE_CONDITION = "YLP2"
FIXED_DISCOUNT_CONDITIONS = ("YIC2", "YIC4", "YPA2")
UNTAXED_FIXED_DISCOUNT_CONDITION = "YDIF"
VARIABLE_DISCOUNT_CONDITION = "ZA01"
PICKUP_DISCOUNT_CONDITION = "YLP9"
MEMO_CONDITION = "YADJ"
VARIABLE_REBATE_CONDITIONS = (
    "YRB0",
    "YRB1",
    "YRB2",
    "YRB4",
    "YRB6",
    "YRBA",
    "YRBC",
    "YRBI",
    "YRBJ",
    "YRBK",
    "YRBM",
    "YRBO",
    "YRBP",
    "YRBQ",
    "YRBR",
    "YRBS",
)
INCENTIVE_REBATE_CONDITIONS = ("YRB3", "YRB5", "YRBB", "YRBL", "YRBN", "YRBT")

# Pseudo-materials that identify the type of a billed memo.
MEMO_MATERIALS = {
    "variable_memo": "80015898",
    "pickup_memo": "80026735",
    "fixed_memo": "80026736",
    "promo_memo": "80026737",
}

# Discount type labels in uploaded files, and the subsets used by the memo and adjustment feeds.
DISCOUNT_TYPES = {
    "fixed_disc": "DFR Fixed Discount",
    "variable_disc": "DFR Variable Discount",
    "pickup_disc": "DFR Pick-up Discount",
    "promo_disc": "DFR Promo",
    "delivery_penalty": "DFR Delivery Penalty",
    "fallout": "DFR Fallout",
    "dmi": "DFR DMI",
    "dmi_fallout": "DFR DMI Fallout",
}
MEMO_DISCOUNTS = ("fixed_disc", "variable_disc", "pickup_disc", "promo_disc")
ADJUSTMENT_DISCOUNTS = (*MEMO_DISCOUNTS, "dmi")

# The reporting company, its ledgers, and the document codes that assign postings to a ledger.
COMPANY_CODE = "1215"
LEADING_LEDGER = "0L"
LOCAL_LEDGER = "L1"
LOCAL_DOC_STATUS = "L"
NON_LEADING_DOC_STATUSES = ("L", "D")
NON_LEADING_DOC_TYPE = "LV"

# Ledger accounts; *_RANGE pairs are inclusive bounds.
PNL_ACCOUNT_RANGE = ("300000000", "899999999")
OTHER_REVENUE_ACCOUNT_RANGE = ("305400000", "305499999")
SALES_CURVE_ACCOUNT = "405801210"
BOOKED_DISCOUNT_ACCOUNTS = ("408107000", "408107200")
HAULAGE_ACCOUNTS = ("710306230", "845201220", "880103130")
CENTRAL_COMMERCIAL_ACCOUNTS = ("865101000", "865101200")
MARKETING_CURVE_ACCOUNT = "894502201"

# Cost and profit centers with special handling.
CENTRAL_PROFIT_CENTER = "PH12150121"
MARKETING_CURVE_COST_CENTER = "1215038109"
WAREHOUSE_PROFIT_CENTERS = (
    "PH12150100",
    "PH12150109",
    "PH12150153",
    "PH12150200",
    "PH12150225",
    "PH1215F160",
)
COMMERCIAL_PROFIT_CENTERS = ("PH12157100", "PH12157104", "PH1215A075", "PH1215A076")

# Primary transport operating costs: functional area, account numbers and profit centers.
PRIMARY_TRANSPORT_AREA = "B32"
PRIMARY_TRANSPORT_ACCOUNT_RANGE = (800000000, 900000000)
PRIMARY_TRANSPORT_EXCLUDED_ACCOUNTS = (
    845201200,
    845201201,
    875108241,
    875108242,
    875108243,
    880103130,
)
PRIMARY_TRANSPORT_PROFIT_CENTERS = (
    CENTRAL_PROFIT_CENTER,
    *(
        f"PH1215A{depot:03d}"
        for depot in (73, *range(82, 150), 157, 158)
        if depot not in (90, 100, 135, 136, 140, 141)
    ),
)

# Business functions, and defaults by profit center unit class.
TRANSPORT_FUNCTION = "TRANSPORT"
WAREHOUSE_FUNCTION = "WHSE & DISTRIBUTION"
COMMERCIAL_FUNCTION = "COMMERCIAL"
COMMERCIAL_UNIT = "CU"
FUNCTIONAL_AREA_BY_UNIT = {
    "MU": "B30",
    "LU": "B24",
    "CU": "B24",
    "HO": "B24",
    "TU": "B23",
}
FUNCTION_BY_UNIT = {
    "TU": TRANSPORT_FUNCTION,
    "MU": WAREHOUSE_FUNCTION,
    "LU": WAREHOUSE_FUNCTION,
    "HO": WAREHOUSE_FUNCTION,
    "CU": COMMERCIAL_FUNCTION,
    "RSM": COMMERCIAL_FUNCTION,
}

# Ledger statement lines. Each class in STANDALONE_LINE_CLASSES maps to a line of the same name.
TRANSPORT_LINE = "Transport"
WAREHOUSE_LINE = "Logistic Operating Expenses (Whse & Distribution)"
COMMERCIAL_LINE = "Commercial Operating Expenses (Commercial)"
SUPPORT_LINE = "Support Services (General & Administrative)"
MARKETING_LINE = "Direct Marketing Expenses"
COGS_LINE = "COGS"
STANDALONE_LINE_CLASSES = (
    "Gross Revenues",
    "Revenue Deductions",
    COGS_LINE,
    MARKETING_LINE,
    "Net Interest",
    "All Other",
    "Income Taxes",
)
STATEMENT_LINE_BY_FUNCTION = {
    TRANSPORT_FUNCTION: TRANSPORT_LINE,
    WAREHOUSE_FUNCTION: WAREHOUSE_LINE,
    "MANUFACTURING": WAREHOUSE_LINE,
    "MANUF": WAREHOUSE_LINE,
    COMMERCIAL_FUNCTION: COMMERCIAL_LINE,
    "Modern Trade": COMMERCIAL_LINE,
}

# Classes and tags used in the mapping sheets.
BY_FUNCTIONAL_AREA_CLASS = "FA"
HEAD_OFFICE_CLASS = "HO Allocated Cost"
HEAD_OFFICE_MARKER = "HO"
OPERATING_EXPENSE_CLASS = "Operating Expenses"
THIRD_PARTY_FREIGHT_CLASS = "FREIGHT TPD"
EQUIPMENT_TAG = "CDO"
VENDING_UNIT = "VENDING"

# Support service names in the cost center sheet, keyed by output column.
CORPORATE_FUNCTIONS = {
    "support_technology": "Technology",
    "support_people": "People",
    "support_finance": "Finance",
    "support_legal": "Legal",
    "support_corporate_affairs": "Corporate & Regulatory Affairs",
    "support_general_management": "General Management",
    "support_strategic_planning": "Strategic Planning",
    "support_special_admin": "Special Admin",
}
OTHER_SUBSIDIARIES = "Other Subs"

# Equipment types and statuses, the customer code for idle vending machines, and shared sales groups.
VENDING = "Vending"
NON_VENDING = "Not Vending"
IN_TRADE = "In Trade"
NOT_IN_TRADE = "Not In Trade"
IDLE_VENDING_CUSTOMER = "OD"
SHARED_SALES_GROUPS = ("L1 Allocation", "L2 Allocation", "L3 Allocation")

# Cost components; the standard cost table has a rate column `<component>_pc` for each.
INGREDIENT_COMPONENTS = (
    "compounding",
    "sugar_sweetner",
    "his_ace_k",
    "other_ing",
    "other_ing_tea",
    "other_ing_sweetner",
    "other_ing_dairy",
    "other_ing_alcohol",
    "other_ing_whiskey",
)
PACKAGING_COMPONENTS = (
    "resin",
    "preform",
    "pet_bottles",
    "cans",
    "closures_crowns",
    "labels",
    "packaging_material_corrugate",
    "stretch_film",
    "shrink_film",
    "separator_sheets",
    "pet_plastic_handles",
    "bags",
    "other_packaging_material",
    "other_packaging_material_straw",
    "co2",
    "primary_packaging",
    "repacking",
)
VARIABLE_CONVERSION_COMPONENTS = (
    "energy",
    "tolling_fee_toller",
    "tolling_fee_pet",
    "pack_filling_oh_rm_specific",
    "pack_filling_oh_rm_alloc",
    "pack_filling_oh_var_specific",
    "pack_filling_oh_var_alloc",
    "pack_filling_bc_pack",
    "distilling_cost",
)
FIXED_CONVERSION_COMPONENTS = (
    "pack_filling_oh_fixed_specific",
    "pack_filling_oh_fixed_alloc",
    "pack_filling_dep_pack_specific",
    "pack_filling_dep_pack_allocated",
)
COST_COMPONENTS = (
    "concentrate",
    *INGREDIENT_COMPONENTS,
    *PACKAGING_COMPONENTS,
    *VARIABLE_CONVERSION_COMPONENTS,
    *FIXED_CONVERSION_COMPONENTS,
    "imp_mother_sku_upl",
    "management_fee",
    "haulage",
    "excise_tax",
)

# Currencies, and the exchange rate type used for group reporting.
LOCAL_CURRENCY = "PHP"
GROUP_CURRENCY = "EUR"
GROUP_RATE_TYPE = "EURX"

# Drink categories in the material master.
DRINK_CATEGORIES = ("Sparkling", "Water", "Juice", "Tea", "Dairy")

# Days that equipment snapshots lag the calendar, and days a period stays open after it ends.
EQUIPMENT_LAG_DAYS = 30
CLOSE_GRACE_DAYS = 5
