"""Archive ledger postings, with support for schema evolution across loads."""

from pyspark.sql import DataFrame

from marginflow.operators.columns import normalise_decimals
from marginflow.sources.schemas import GL_ITEMS, WIDE_DECIMAL, struct, types_of
from marginflow.sources.warehouse import TableSpec, Warehouse

_CODE_COMMENTS = {
    "acc_docnum": "Accounting document; numbers start anew each year",
    "fisc_year": "Fiscal year",
    "comp_code": "Company",
    "ledger": "Leading or local ledger",
    "item_num": "Item of the document",
    "gl_account": "Ledger account",
    "profit_center": "Profit center",
}
_AMOUNT_COMMENTS = {
    "debit_amount": "Debit",
    "credit_amount": "Credit",
    "balance": "Debit less credit",
}

POSTING_ARCHIVE = TableSpec(
    "posting_archive",
    "Ledger postings as loaded; columns added by later loads are null in earlier rows",
    struct(
        **types_of(GL_ITEMS, *_CODE_COMMENTS),
        **dict.fromkeys(_AMOUNT_COMMENTS, WIDE_DECIMAL)
    ),
    column_comments=_CODE_COMMENTS | _AMOUNT_COMMENTS,
)


def append_postings(warehouse: Warehouse, postings_df: DataFrame) -> None:
    """Append to `POSTING_ARCHIVE`, casting existing and new decimal columns to `WIDE_DECIMAL`."""
    warehouse.table(POSTING_ARCHIVE).append(
        normalise_decimals(postings_df, WIDE_DECIMAL)
    )
