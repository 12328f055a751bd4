"""Generate a dirty copy of the input tables. All injected data quality issues are synthetic.

The copy preserves the invariants the jobs rely on: required columns stay non-null, master data
keys stay unique, and rows that share an identifier are exact duplicates.
"""

from pathlib import Path

from marginflow.sources.schemas import INPUT_TABLES
from tests.compare import connect

REQUIRED_COLUMNS = {
    "copa_items": "record_id fisc_per fisc_year posting_date loaded_at",
    "billing_items": "bill_docnum bill_itemnum fisc_per bill_date loaded_at",
    "billing_conditions": "bill_docnum bill_itemnum condition_type loaded_at",
    "gl_header": "acc_docnum fisc_year comp_code fisc_per posting_date loaded_at",
    "gl_items": "acc_docnum fisc_year comp_code ledger item_num gl_account loaded_at",
    "finance_feeds": "feed fisc_per loaded_at",
    "cdo_history": "equipment fisc_per fisc_year loaded_at",
    "current_outlets": "customer",
    "current_materials": "material",
    "standard_cogs": "material fisc_year start_at",
    "fiscal_periods": "fisc_per fisc_year period_number period_start period_end",
    "lookup_sheets": "code sheet",
}
TABLES_WITH_DUPLICATES = (
    "copa_items",
    "billing_conditions",
    "gl_items",
    "finance_feeds",
    "cdo_history",
)

EDGE_CASES_SQL = """
-- One customer and material hold a third of the records, all in one period.
UPDATE copa_items
SET customer = (SELECT mode(customer) FROM copa_items),
    material = (SELECT mode(material) FROM copa_items),
    fisc_per = '2024012', fisc_year = 2024
WHERE hash(record_id) % 3 = 0;
-- One billing item holds a third of the conditions, half of them exact copies.
CREATE TABLE hot AS
SELECT * FROM billing_conditions WHERE condition_type = 'YIC2' ORDER BY ALL LIMIT 1;
INSERT INTO billing_conditions
SELECT hot.* REPLACE (if(n % 2 = 0, hot.condition_val, n / 100) AS condition_val)
FROM hot, range(17000) AS numbers (n);
-- One accounting document holds a third of the postings.
CREATE TABLE long_document AS
SELECT * FROM gl_items WHERE ledger = '0L' AND gl_account LIKE '8%' ORDER BY ALL LIMIT 1;
INSERT INTO gl_items
SELECT long_document.* REPLACE (100000 + n AS item_num)
FROM long_document, range(5500) AS numbers (n);
-- Periods that the calendar lacks, an empty customer code, and a period whose budget is zero.
UPDATE copa_items SET fisc_per = '2023013' WHERE fisc_per = '2023012' AND hash(record_id) % 5 = 1;
UPDATE copa_items SET customer = '' WHERE hash(record_id) % 300 = 1;
DELETE FROM fiscal_periods WHERE fisc_per = '2024008';
UPDATE finance_feeds SET mgsv_ucs = 0 WHERE feed = 'budget' AND fisc_per = '2024002';
-- Periods without ledger documents or equipment, and a calendar that overlaps.
DELETE FROM gl_header WHERE fisc_per = '2023007';
DELETE FROM cdo_history WHERE fisc_per = '2023009';
UPDATE fiscal_periods SET period_end = period_end + 3 WHERE fisc_per = '2023004';
-- Document numbers that both companies use, and accounts that only look like numbers.
INSERT INTO gl_header
SELECT * REPLACE (if(comp_code = '1215', '1340', '1215') AS comp_code)
FROM gl_header WHERE hash(acc_docnum) % 9 = 0;
UPDATE gl_items
SET gl_account = ['0' || gl_account, gl_account || chr(10), gl_account || '.0'][1 + item_num % 3]
WHERE hash(acc_docnum, item_num) % 40 = 0;
-- Factors of zero, outlets that are not assigned, and a statement tree with a loop.
UPDATE standard_cogs SET conv_to_unit_case = 0 WHERE hash(material, start_at) % 25 = 0;
UPDATE current_outlets SET bus_type_ext = 'xx', trade_grp = 'xx', sales_grp = 'xx'
WHERE hash(customer) % 20 = 0;
UPDATE lookup_sheets SET parent_code = (SELECT max(code) FROM lookup_sheets WHERE sheet = 'pl_node')
WHERE sheet = 'pl_node' AND parent_code IS NULL;
"""


def write_dirty_copy(source: str, target: Path) -> None:
    """Copy all input tables, injecting key skew, edge cases, optional-column nulls and duplicates."""
    with connect(source) as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE TABLE copied AS FROM {name}; DROP VIEW {name};"
                f"ALTER TABLE copied RENAME TO {name}"
            )
        connection.execute(EDGE_CASES_SQL)
        for name, schema in INPUT_TABLES.items():
            nullify_exprs = ", ".join(
                f"if(hash(t, '{column}') % 41 = 0, NULL, {column}) AS {column}"
                for column in schema.names
                if column not in REQUIRED_COLUMNS[name].split()
            )
            query = f"SELECT * REPLACE ({nullify_exprs}) FROM {name} t"
            if name in TABLES_WITH_DUPLICATES:
                query = f"{query} UNION ALL {query} WHERE hash(t) % 29 = 0"
            connection.execute(f"COPY ({query}) TO '{target / name}.parquet'")
