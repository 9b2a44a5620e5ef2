"""Appending a comma-separated currency dictionary file to the dictionary table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerspark.sources.csvfiles import read_positional
from ledgerspark.sources.schemas import DICT_CURRENCY, TableSpec
from ledgerspark.sources.warehouse import Warehouse


def reload_dictionary(wh: Warehouse, path: str, target: TableSpec = DICT_CURRENCY, sep: str = ",") -> DataFrame:
    """Append the file's rows, fields bound by position after the header, to ``target``.

    The whole file is validated first; a file with any unparseable field loads
    nothing. Rows already in the table stay, so loading a file twice doubles it.
    """
    wh.audit(f"reload {target.name}", "start", path)
    rows = read_positional(wh.spark, path, target.schema, sep=sep)
    n = wh.append(target, rows)
    wh.audit(f"reload {target.name}", "end", f"{path}: {n} rows appended", n)
    return wh.read(target)
