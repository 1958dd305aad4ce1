"""Sync the table of manually entered monthly costs with the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from haulshare.operators.billing import align_cost_inputs
from haulshare.operators.calendar import month_labels
from haulshare.session import checkpoint
from haulshare.sources.tables import Table


def sync_cost_inputs(table: Table, ledger: DataFrame) -> DataFrame:
    """Sync ``table`` to exactly the ledger's months, zero-filling new ones, and return each month's sync action.

    Skips the write if the table is already in sync.
    """
    stored = table.read()
    actions = checkpoint(align_cost_inputs(month_labels(ledger), stored))
    noop_actions = stored.withColumn("sync_action", lit("kept")).select(
        *actions.columns
    )
    if not actions.subtract(noop_actions).isEmpty():
        table.replace(actions.filter("sync_action != 'dropped'").drop("sync_action"))
    return actions
