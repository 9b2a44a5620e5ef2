"""Writing the balance-chain repair back over its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.operators.repair import repair_opening
from ledgerspark.sources.schemas import ACCOUNT_BALANCE, TableSpec
from ledgerspark.sources.warehouse import Warehouse


def apply_balance_repair(wh: Warehouse, spec: TableSpec = ACCOUNT_BALANCE) -> DataFrame:
    """Replace the stored chain with its opening-amount repair.

    The repaired rows go to a new table version while the current one is
    read, so a failed write leaves the original table intact and readable.
    """
    wh.audit("apply_balance_repair", "start")
    rows = wh.replace(spec, repair_opening(wh.read(spec)))
    wh.audit("apply_balance_repair", "end", f"{rows} rows rewritten", rows)
    return wh.read(spec)
