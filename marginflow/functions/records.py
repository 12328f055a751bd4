"""Shared predicates and derived measures for billing records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginflow import rules


def is_finished_good() -> Column:
    """True if the material is manufactured in-house, as opposed to traded goods or empties."""
    return F.col("material_type") == rules.FINISHED_GOODS


def is_domestic_drink() -> Column:
    """True if the material is non-null and is neither an export item nor gas."""
    return ~F.col("material").isin(*rules.EXPORT_MATERIALS, *rules.GAS_MATERIALS)


def is_external_customer() -> Column:
    """True if the customer is non-null and is not an internal customer."""
    return ~F.col("customer").startswith(rules.INTERNAL_CUSTOMER_PREFIX)


def is_free_goods() -> Column:
    """True if the goods were supplied free of charge; null if the document type is null."""
    return F.col("sales_doc_type").isin(*rules.FREE_GOODS_DOC_TYPES)


def is_priced_sale() -> Column:
    """True if the record is a standard sale from which a price per case can be derived."""
    return (
        (F.col("sales_doc_type") == rules.STANDARD_SALE_DOC_TYPE)
        & F.col("material").isNotNull()
        & F.col("net_share").isNotNull()
        & (F.col("physical_case_qty") > 0)
    )


def net_revenue() -> Column:
    """Return revenue net of excise and promotions, treating null amounts as 0."""
    return F.zeroifnull("net_share") - F.zeroifnull("trade_promo")
