"""Registry that maps query names to query functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marginflow.plans import close
from marginflow.plans.analytics import queries as analytics
from marginflow.plans.audits import queries as audits
from marginflow.plans.costing import queries as costing
from marginflow.plans.equipment import queries as equipment
from marginflow.plans.learning import queries as learning
from marginflow.plans.ledger import queries as ledger
from marginflow.plans.lines import queries as lines
from marginflow.plans.maintenance import queries as maintenance
from marginflow.plans.pricing import queries as pricing
from marginflow.plans.reporting import queries as reporting
from marginflow.plans.volume import queries as volume
from marginflow.streaming import queries as streaming

QUERY_MODULES = (
    ledger,
    volume,
    costing,
    pricing,
    equipment,
    lines,
    reporting,
    audits,
    maintenance,
    analytics,
    learning,
    streaming,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "monthly_close": close.monthly_close,
    **{
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    },
}
