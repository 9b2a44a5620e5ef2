"""Declared schemas of the raw extracts and of the stored tables.

Raw extracts keep the types they arrive with (amounts and rates as doubles,
``line_no`` as the file line). Stored tables carry exact decimals and their
primary keys; :mod:`ledgerspark.operators.cleaning` turns one into the other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerspark.functions.money import MONEY, RATE


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


KEY, DATE, STR, INT, DBL = LongType(), DateType(), StringType(), IntegerType(), DoubleType()

# ---- raw extracts, as the files arrive -------------------------------------

EXTRACTS: dict[str, StructType] = {
    "ft_posting_f": _struct(
        ("oper_date", DATE), ("credit_account_rk", KEY), ("debet_account_rk", KEY),
        ("credit_amount", DBL), ("debet_amount", DBL), ("load_ts", TimestampNTZType()),
    ),
    "ft_balance_f": _struct(
        ("on_date", DATE), ("account_rk", KEY), ("currency_rk", KEY), ("balance_out", DBL), ("line_no", KEY),
    ),
    "ft_balance_next_f": _struct(
        ("on_date", DATE), ("account_rk", KEY), ("currency_rk", KEY), ("balance_out", DBL), ("line_no", KEY),
    ),
    "md_account_d": _struct(
        ("data_actual_date", DATE), ("data_actual_end_date", DATE), ("account_rk", KEY),
        ("account_number", STR), ("char_type", STR), ("currency_rk", KEY), ("currency_code", STR),
        ("line_no", KEY),
    ),
    "md_currency_d": _struct(
        ("currency_rk", KEY), ("data_actual_date", DATE), ("data_actual_end_date", DATE),
        ("currency_code", STR), ("code_iso_char", STR), ("line_no", KEY),
    ),
    "md_exchange_rate_d": _struct(
        ("data_actual_date", DATE), ("data_actual_end_date", DATE), ("currency_rk", KEY),
        ("reduced_cource", DBL), ("code_iso_num", STR), ("line_no", KEY),
    ),
    "md_ledger_account_s": _struct(
        ("chapter", STR), ("chapter_name", STR), ("section_number", INT), ("section_name", STR),
        ("subsection_name", STR), ("ledger1_account", INT), ("ledger1_account_name", STR),
        ("ledger_account", INT), ("ledger_account_name", STR), ("characteristic", STR),
        ("start_date", DATE), ("end_date", DATE), ("line_no", KEY),
    ),
    # second data set: source tables of the account and loan-holiday marts
    "rd_account": _struct(("account_rk", KEY), ("department_rk", KEY), ("currency_cd", STR)),
    "account_balance": _struct(
        ("account_rk", KEY), ("effective_date", DATE), ("account_in_sum", MONEY), ("account_out_sum", MONEY),
    ),
    "deal_info": _struct(
        ("deal_rk", KEY), ("account_rk", KEY), ("deal_num", STR), ("deal_name", STR), ("deal_sum", MONEY),
        ("client_rk", KEY), ("agreement_rk", KEY), ("deal_start_date", DATE), ("department_rk", KEY),
        ("product_rk", KEY), ("deal_type_cd", STR), ("effective_from_date", DATE), ("effective_to_date", DATE),
    ),
    "loan_holiday": _struct(
        ("deal_rk", KEY), ("loan_holiday_type_cd", STR), ("loan_holiday_start_date", DATE),
        ("loan_holiday_finish_date", DATE), ("loan_holiday_fact_finish_date", DATE),
        ("loan_holiday_finish_flg", BooleanType()), ("loan_holiday_last_possible_date", DATE),
        ("effective_from_date", DATE), ("effective_to_date", DATE),
    ),
    "loan_holiday_log": _struct(
        ("deal_rk", KEY), ("loan_holiday_start_date", DATE), ("recorded_ts", TimestampNTZType()), ("loan_holiday_type_cd", STR),
        ("loan_holiday_finish_date", DATE), ("product_rk", KEY), ("deal_sum", MONEY), ("loan_holiday_fact_finish_date", DATE),
        ("loan_holiday_finish_flg", BooleanType()),
    ),
    "product": _struct(
        ("product_rk", KEY), ("product_name", STR), ("effective_from_date", DATE), ("effective_to_date", DATE),
    ),
    "dict_currency": _struct(
        ("currency_cd", STR), ("currency_name", STR), ("effective_from_date", DATE), ("effective_to_date", DATE),
    ),
}


# ---- stored tables ---------------------------------------------------------


@dataclass(frozen=True)
class TableSpec:
    """A stored table: namespace, schema, primary key, text length limits and references to other tables.

    ``buckets``: a new table is stored in so many parts by the hash of its key, so that an upsert rewrites only the parts that it
    touches. ``references``: the table whose column of the same name, or the one named after a dot, has to hold a column's values.
    """

    namespace: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    buckets: int = 0
    references: dict[str, str] = field(default_factory=dict)

    @property
    def qualified(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


#: Parts of the keyed tables that grow with the number of accounts.
BUCKETS = 64

POSTINGS = TableSpec(
    "ds", "ft_posting_f",
    _struct(("oper_date", DATE), ("credit_account_rk", KEY), ("debet_account_rk", KEY),
            ("credit_amount", MONEY), ("debet_amount", MONEY)),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"),
    references={"credit_account_rk": "md_account_d.account_rk", "debet_account_rk": "md_account_d.account_rk"},
)
BALANCE_SNAPSHOT = TableSpec(
    "ds", "ft_balance_f",
    _struct(("on_date", DATE), ("account_rk", KEY), ("currency_rk", KEY), ("balance_out", MONEY)),
    key=("on_date", "account_rk"), not_null=("on_date", "account_rk"), buckets=BUCKETS,
    references={"account_rk": "md_account_d", "currency_rk": "md_currency_d"},
)
ACCOUNTS = TableSpec(
    "ds", "md_account_d",
    _struct(("data_actual_date", DATE), ("data_actual_end_date", DATE), ("account_rk", KEY),
            ("account_number", STR), ("char_type", STR), ("currency_rk", KEY), ("currency_code", STR)),
    key=("data_actual_date", "account_rk"),
    not_null=("data_actual_date", "data_actual_end_date", "account_rk", "account_number", "char_type",
              "currency_rk", "currency_code"),
    max_length={"account_number": 20, "char_type": 1, "currency_code": 3}, buckets=BUCKETS,
    references={"currency_rk": "md_currency_d"},
)
CURRENCIES = TableSpec(
    "ds", "md_currency_d",
    _struct(("currency_rk", KEY), ("data_actual_date", DATE), ("data_actual_end_date", DATE),
            ("currency_code", STR), ("code_iso_char", STR)),
    key=("currency_rk", "data_actual_date"), not_null=("currency_rk", "data_actual_date"),
    max_length={"currency_code": 3, "code_iso_char": 3},
)
EXCHANGE_RATES = TableSpec(
    "ds", "md_exchange_rate_d",
    _struct(("data_actual_date", DATE), ("data_actual_end_date", DATE), ("currency_rk", KEY),
            ("reduced_cource", RATE), ("code_iso_num", STR)),
    key=("data_actual_date", "currency_rk"), not_null=("data_actual_date", "currency_rk"),
    max_length={"code_iso_num": 3}, references={"currency_rk": "md_currency_d"},
)
LEDGER_DIRECTORY = TableSpec(
    "ds", "md_ledger_account_s",
    StructType([f for f in EXTRACTS["md_ledger_account_s"].fields if f.name != "line_no"]),
    key=("ledger_account", "start_date"), not_null=("ledger_account", "start_date"),
    max_length={"chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21, "ledger1_account_name": 47,
                "ledger_account_name": 153, "characteristic": 1},
)

POSTING_FILE_ROWS = _struct(
    ("file_name", STR), ("delivered_ts", TimestampNTZType()), ("oper_date", DATE), ("credit_account_rk", KEY),
    ("debet_account_rk", KEY), ("credit_amount", DBL), ("debet_amount", DBL),
)
FILE_POSTINGS = TableSpec("ds", "posting_files", StructType([POSTING_FILE_ROWS["file_name"], *POSTINGS.schema.fields]))

TURNOVER_MART = TableSpec(
    "dm", "dm_account_turnover_f",
    _struct(("on_date", DATE), ("account_rk", KEY), ("credit_amount", MONEY), ("credit_amount_rub", MONEY),
            ("debet_amount", MONEY), ("debet_amount_rub", MONEY)),
    partition_by=("on_date",),
)
BALANCE_MART = TableSpec(
    "dm", "dm_account_balance_f",
    _struct(("on_date", DATE), ("account_rk", KEY), ("balance_out", MONEY), ("balance_out_rub", MONEY)),
    partition_by=("on_date",),
)

STATEMENT_FILES = TableSpec("files", "account_statements", _struct(
    ("on_date", DATE), ("account_rk", KEY), ("opening", MONEY), ("debet_amount", MONEY), ("credit_amount", MONEY), ("closing", MONEY),
))
STATEMENT_MANIFEST = TableSpec("files", "account_statements_manifest", _struct(
    ("department_rk", KEY), ("accounts", KEY), ("row_count", KEY), ("debet_total", MONEY), ("credit_total", MONEY), ("file_name", STR),
))

_F101_MEASURES = [
    f"{measure}_{part}"
    for measure in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for part in ("rub", "val", "total")
]
FORM_101 = TableSpec(
    "dm", "dm_f101_round_f",
    _struct(("from_date", DATE), ("to_date", DATE), ("chapter", STR), ("ledger_account", STR),
            ("characteristic", STR), *[(m, MONEY) for m in _F101_MEASURES]),
    partition_by=("from_date", "to_date"),
)
FORM_101_COPY = TableSpec("dm", "dm_f101_round_f_v2", FORM_101.schema)
FORM_101_REISSUED = TableSpec("dm", "dm_f101_round_f_reissued", StructType([StructField("issue", STR), *FORM_101.schema.fields]))
FORM_101_MEASURES = tuple(_F101_MEASURES)

DICT_CURRENCY = TableSpec("dm", "dict_currency", EXTRACTS["dict_currency"])
ACCOUNT_BALANCE = TableSpec("rd", "account_balance", EXTRACTS["account_balance"])
ACCOUNT_BALANCE_MART = TableSpec(
    "dm", "account_balance_turnover",
    _struct(("account_rk", KEY), ("currency_name", STR), ("department_rk", KEY), ("effective_date", DATE),
            ("account_in_sum", MONEY), ("account_out_sum", MONEY)),
)
LOAN_HOLIDAY_MART = TableSpec(
    "dm", "loan_holiday_info",
    _struct(("deal_rk", KEY), ("effective_from_date", DATE), ("effective_to_date", DATE), ("agreement_rk", KEY),
            ("account_rk", KEY), ("client_rk", KEY), ("department_rk", KEY), ("product_rk", KEY),
            ("product_name", STR), ("deal_type_cd", STR), ("deal_start_date", DATE), ("deal_name", STR),
            ("deal_number", STR), ("deal_sum", MONEY), ("loan_holiday_type_cd", STR),
            ("loan_holiday_start_date", DATE), ("loan_holiday_finish_date", DATE),
            ("loan_holiday_fact_finish_date", DATE), ("loan_holiday_finish_flg", BooleanType()),
            ("loan_holiday_last_possible_date", DATE)),
)
ACCOUNT_SKETCHES = TableSpec("dm", "daily_account_sketches", _struct(("on_date", DATE), ("accounts", BinaryType())))
HOLIDAY_TERMS_MART = TableSpec(
    "dm", "holiday_terms",
    _struct(("deal_rk", KEY), ("effective_from_date", DATE), ("loan_holiday_type_cd", STR), ("loan_holiday_start_date", DATE),
            ("deal_from_date", DATE), ("account_rk", KEY), ("client_rk", KEY), ("deal_sum", MONEY), ("product_rk", KEY),
            ("product_name", STR)),
)

DETAIL_TABLES = {
    spec.name: spec
    for spec in (POSTINGS, BALANCE_SNAPSHOT, ACCOUNTS, CURRENCIES, EXCHANGE_RATES, LEDGER_DIRECTORY)
}
