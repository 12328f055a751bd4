"""Data quality checks for input issues that would distort the P&L if left undetected."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import money_total
from marginflow.functions.text import clean_text
from marginflow.operators.columns import (
    derive_columns,
    union_by_name,
    aggregate_by,
    unpivot,
)
from marginflow.operators.joins import lookup_small
from marginflow.operators.quality import find_duplicate_keys, null_counts
from marginflow.plans.ledger.balances import DOCUMENT_KEY, POSTING_CODE_COLUMNS
from marginflow.plans.ledger.mappings import SHEET_BY_CODE
from marginflow.sources.inputs import Inputs, sheet

BILLED_PER_PERIOD_SQL = """
SELECT billed.fisc_per, calendar.period_label, billed.* EXCEPT (fisc_per)
FROM (
  SELECT fisc_per, count(*) AS records, count_if(material_type = :empties) AS records_of_empties,
         CAST(coalesce(sum(physical_case_qty), 0) AS decimal(38,3)) AS physical_case_qty,
         CAST(coalesce(sum(net_share), 0) AS decimal(38,2)) AS net_share
  FROM {copa_items}
  GROUP BY fisc_per
) AS billed
LEFT JOIN {fiscal_periods} AS calendar ON calendar.fisc_per = billed.fisc_per
ORDER BY billed.fisc_per
"""


def billed_per_period(inputs: Inputs) -> DataFrame:
    """Return billing control totals, ordered by period, for verification before a close."""
    return inputs.sql(BILLED_PER_PERIOD_SQL, {"empties": rules.EMPTIES})


def find_duplicate_upload_keys(uploads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate business keys and count the uploads each one appears in.

    One upload indicates a duplicate row within a file; several indicate a resubmitted file.
    """
    file_name = F.col("source_metadata.file_name")
    modified_at = F.col("source_metadata.modified_at")
    return find_duplicate_keys(
        uploads,
        keys,
        upload_count=F.count_distinct(F.struct(file_name, modified_at)),
        first_file=F.min(file_name),
        amount=money_total("amount"),
    )


def find_unmapped_codes(
    postings: DataFrame,
    records: DataFrame,
    sheets: DataFrame,
    outlets: DataFrame,
    materials: DataFrame,
) -> DataFrame:
    """Find codes missing from mapping sheets or master data, with row counts and amounts."""
    join_keys = ["code_kind", "code"]

    def aggregate_code_usage(
        df: DataFrame, amount_col: str, code_cols: Sequence[str]
    ) -> DataFrame:
        codes = unpivot(df, [amount_col], code_cols, *join_keys).dropna(subset="code")
        return aggregate_by(
            codes, join_keys, row_count="count(*)", amount=money_total(amount_col)
        )

    def select_codes(reference_df: DataFrame, column: str, kind: str) -> DataFrame:
        return reference_df.select(
            F.lit(kind).alias("code_kind"), F.col(column).alias("code")
        )

    mapped_codes = union_by_name(
        *(
            select_codes(sheet(sheets, SHEET_BY_CODE[c]), "code", c)
            for c in POSTING_CODE_COLUMNS
        )
    )
    master_codes = select_codes(outlets, "customer", "customer").union(
        select_codes(materials, "material", "material")
    )
    return union_by_name(
        lookup_small(
            aggregate_code_usage(postings, "balance", POSTING_CODE_COLUMNS),
            mapped_codes,
            join_keys,
            "left_anti",
        ),
        aggregate_code_usage(records, "net_share", ["customer", "material"]).join(
            master_codes, join_keys, "left_anti"
        ),
    )


def find_invalid_documents(headers: DataFrame, postings: DataFrame) -> DataFrame:
    """Find accounting documents with no header, no items, duplicate items or a nonzero balance.

    Items are aggregated before the join to headers, so even a large document joins as one row.
    """
    items = aggregate_by(
        postings,
        [*DOCUMENT_KEY, "ledger", "item_num"],
        copies="count(*)",
        balance="sum(balance)",
    )
    document_totals = aggregate_by(
        items,
        DOCUMENT_KEY,
        item_rows="sum(copies)",
        copied_rows="sum(copies - 1)",
        imbalance=money_total("balance"),
    )
    documents = headers.select(*DOCUMENT_KEY, "fisc_per").join(
        document_totals, list(DOCUMENT_KEY), "full"
    )
    problem = (
        F.when(F.col("fisc_per").isNull(), "no_header")
        .when(F.col("item_rows").isNull(), "no_items")
        .when(F.col("copied_rows") > 0, "copied_items")
        .when(F.col("imbalance") != 0, "unbalanced")
    )
    metrics = (
        F.zeroifnull(name).alias(name)
        for name in ("item_rows", "copied_rows", "imbalance")
    )
    classified_df = documents.select(
        *DOCUMENT_KEY, "fisc_per", problem.alias("problem"), *metrics
    )
    return classified_df.dropna(subset="problem")


def count_nulls_per_column(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column of the given tables."""
    return union_by_name(
        *(
            null_counts(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        )
    )


def clean_distinct_texts(df: DataFrame, column: str) -> DataFrame:
    """Return a text column's distinct values and their cleaned forms, cleaning each only once."""
    texts = aggregate_by(
        df.dropna(subset=column),
        [F.lit(column).alias("column_name"), F.col(column).alias("raw_text")],
        row_count="count(*)",
    )
    texts = derive_columns(
        texts, clean_text=clean_text("raw_text"), changed="clean_text <> raw_text"
    )
    return texts.select("column_name", "raw_text", "clean_text", "changed", "row_count")
