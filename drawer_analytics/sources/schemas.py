"""Declared schemas of the head-office extracts.

Money is ``decimal(19,4)`` holding whole cents; workstations and employee
numbers are text because their leading zeros and blanks are significant;
timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(19, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


INV_PAY = _schema(
    ("pay_id", LongType()),
    ("invoice_no", LongType()),
    ("store", StringType()),
    ("pay_date", DateType()),
    ("workstation_id", StringType()),
    ("emp_num", StringType()),
    ("method", StringType()),
    ("pay_amt", MONEY),
    ("payment_discount", MONEY),
    ("loaded_at", TimestampType()),
)

INVOICE = _schema(
    ("invoice_no", LongType()),
    ("store", StringType()),
    ("date_sent", DateType()),
    ("ship_dest", StringType()),
    ("emp_num", StringType()),
    ("invoice_time", TimestampType()),
    ("tax1", MONEY),
    ("tax2", MONEY),
    ("loaded_at", TimestampType()),
)

PAY_OUT = _schema(
    ("payout_id", LongType()),
    ("voucher_no", LongType()),
    ("store", StringType()),
    ("pay_date", DateType()),
    ("wsid", StringType()),
    ("cashier", StringType()),
    ("line_amt", MONEY),
    ("pay_total", MONEY),
    ("reason", StringType()),
    ("loaded_at", TimestampType()),
)

ACTION_LOG = _schema(
    ("log_id", LongType()),
    ("store", StringType()),
    ("act_date", DateType()),
    ("ws", StringType()),
    ("operator_id", StringType()),
    ("action", StringType()),
    ("affected_amt", MONEY),
    ("act_time", TimestampType()),
    ("loaded_at", TimestampType()),
)

SYSTEM_PARM = _schema(
    ("store", StringType()),
    ("field_id", StringType()),
    ("field_value", StringType()),
)

REPORT_QUEUE = _schema(
    ("id", LongType()),
    ("store", StringType()),
    ("dt", StringType()),
    ("ws", StringType()),
    ("type", StringType()),
    ("status", StringType()),
    ("submitted_at", TimestampType()),
    ("print_at", TimestampType()),
    ("print_by", StringType()),
)

QUEUE_EVENTS = _schema(
    ("request_id", LongType()),
    ("seq", IntegerType()),
    ("ts", TimestampType()),
    ("status", StringType()),
    ("message", StringType()),
    ("received_at", TimestampType()),
)

CONTROL_TOTALS = _schema(
    ("store", StringType()),
    ("dt", DateType()),
    ("ws", StringType()),
    ("net_sales", MONEY),
    ("tax_1", MONEY),
    ("tax_2", MONEY),
    ("total_sales", MONEY),
)

CASH_COUNTS = _schema(
    ("store", StringType()),
    ("dt", DateType()),
    ("ws", StringType()),
    ("counted_amt", MONEY),
    ("counted_by", StringType()),
    ("counted_at", TimestampType()),
)

STORE_LAYOUTS = _schema(
    ("store", StringType()),
    ("layout", StringType()),
)

TABLES: dict[str, StructType] = {
    "inv_pay": INV_PAY,
    "invoice": INVOICE,
    "pay_out": PAY_OUT,
    "action_log": ACTION_LOG,
    "system_parm": SYSTEM_PARM,
    "report_queue": REPORT_QUEUE,
    "queue_events": QUEUE_EVENTS,
    "control_totals": CONTROL_TOTALS,
    "cash_counts": CASH_COUNTS,
    "store_layouts": STORE_LAYOUTS,
}

FACT_TABLES = ("inv_pay", "invoice", "pay_out", "action_log")

# Facts whose rows can be delivered twice; row ids of the others are unique.
REPEATED_FACTS = ("inv_pay", "action_log")

# Columns naming a fact row's business date and workstation, per fact table.
FACT_KEYS: dict[str, tuple[str, str, str, str]] = {
    # table: (row id, business date, workstation, employee)
    "inv_pay": ("pay_id", "pay_date", "workstation_id", "emp_num"),
    "invoice": ("invoice_no", "date_sent", "ship_dest", "emp_num"),
    "pay_out": ("payout_id", "pay_date", "wsid", "cashier"),
    "action_log": ("log_id", "act_date", "ws", "operator_id"),
}


def conformed_names(name: str) -> dict[str, str]:
    """The common names of a fact's date, workstation and employee columns."""
    return dict(zip(FACT_KEYS[name][1:], ("dt", "ws", "emp")))
