"""Table specs for the nine service-desk tables.

Each spec declares the stored Spark schema, which columns are required, text widths
and digit limits, which text columns are blank-padded codes (trimmed before they are
compared), the keys, the references to other tables and the row rules. Integrity
checks, loaders and the table profile are all driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    # Maximum characters for text, maximum digits for whole numbers.
    width: int | None = None
    # Blank-padded code: trailing blanks are padding and are removed before comparing.
    padded: bool = False

    @property
    def is_id(self) -> bool:
        return self.name.endswith("_id")


@dataclass(frozen=True)
class Reference:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class Rule:
    """A row rule. It fails only when the predicate is false; NULL passes."""

    name: str
    column: str
    sql: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def with_rule(self, rule: Rule) -> "TableSpec":
        return TableSpec(self.name, self.columns, self.key, self.references, self.rules + (rule,))


S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()

BANK = TableSpec(
    "bank",
    (
        Column("bank_id", S, True, 3, padded=True),
        Column("bank_name", S, True, 100),
        Column("sla_time", I, True, 3),
        Column("bank_contact_number", L, True, 11),
        Column("bank_manager", S, True, 50),
    ),
    key=("bank_id",),
    rules=(Rule("sla_time > 0", "sla_time", "sla_time > 0"),),
)

DEPARTMENT = TableSpec(
    "department",
    (
        Column("department_id", S, True, 5, padded=True),
        Column("department_name", S, True, 100),
        Column("department_manager", S, True, 50),
        Column("dp_contact_number", L, True, 11),
        Column("department_category", S, True, 10, padded=True),
    ),
    key=("department_id",),
)

# date_of_hire is stored as DD-MON-YY text and becomes a timestamp when loaded.
EMPLOYEE = TableSpec(
    "employee",
    (
        Column("employee_id", L, True, 10),
        Column("department_id", S, False, 5, padded=True),
        Column("ee_first_name", S, True, 50),
        Column("ee_last_name", S, True, 50),
        Column("date_of_hire", S, True),
        Column("supervisor_id", L, False, 10),
    ),
    key=("employee_id",),
    references=(
        Reference(("department_id",), "department", ("department_id",)),
        Reference(("supervisor_id",), "employee", ("employee_id",)),
    ),
)

MERCHANT = TableSpec(
    "merchant",
    (
        Column("merchant_id", S, True, 10, padded=True),
        Column("merchant_add", S, True, 100),
        Column("merchant_name", S, True, 50),
        Column("contact_number", L, True, 11),
    ),
    key=("merchant_id", "merchant_add"),
)

TERMINAL = TableSpec(
    "terminal",
    (
        Column("terminal_id", S, True, 10, padded=True),
        Column("bank_id", S, False, 3, padded=True),
        Column("merchant_id", S, True, 10, padded=True),
        Column("merchant_add", S, True, 100),
        Column("contact_person", S, True, 100),
    ),
    key=("terminal_id",),
    references=(
        Reference(("bank_id",), "bank", ("bank_id",)),
        Reference(("merchant_id", "merchant_add"), "merchant", ("merchant_id", "merchant_add")),
    ),
)

WAREHOUSE = TableSpec(
    "warehouse",
    (
        Column("warehouse_id", S, True, 5, padded=True),
        Column("terminal_part_no", S, True, 3, padded=True),
        Column("quantity", L),
    ),
    key=("warehouse_id", "terminal_part_no"),
)

# The rule that add_quantity_constraint attaches to the stored warehouse table.
QUANTITY_RULE = Rule("quantity > -1", "quantity", "quantity > -1")

# Stored with the minimum under its source name mini_stock; loading renames it min_stock.
STAGING_DEP = TableSpec(
    "staging_dep",
    (
        Column("department_id", S, False, 5, padded=True),
        Column("warehouse_id", S, False, 5, padded=True),
        Column("terminal_part_no", S, False, 3, padded=True),
        Column("quantity_in_hand", L),
        Column("mini_stock", L),
        Column("max_stock", L),
    ),
    references=(
        Reference(("department_id",), "department", ("department_id",)),
        Reference(("warehouse_id", "terminal_part_no"), "warehouse", ("warehouse_id", "terminal_part_no")),
    ),
)

SERVICE_ORDER = TableSpec(
    "service_order",
    (
        Column("service_order_id", S, True, 12, padded=True),
        Column("bank_id", S, False, 3, padded=True),
        Column("terminal_id", S, False, 10, padded=True),
        Column("service_order_creation_time", TS),
        Column("service_order_resolution_time", TS),
        Column("flm_comments", S, False, 100),
        Column("call_center_comments", S, False, 100),
        Column("engineer_comments", S, False, 100),
        Column("service_order_status", S, True, 100),
    ),
    key=("service_order_id",),
    references=(
        Reference(("bank_id",), "bank", ("bank_id",)),
        Reference(("terminal_id",), "terminal", ("terminal_id",)),
    ),
)

SERVICE_ORDER_ASSIGNMENT = TableSpec(
    "service_order_assignment",
    (
        Column("service_order_id", S, True, 12, padded=True),
        Column("employee_id", L, True, 10),
        Column("department_id", S, True, 5, padded=True),
    ),
    key=("service_order_id", "employee_id", "department_id"),
    references=(
        Reference(("service_order_id",), "service_order", ("service_order_id",)),
        Reference(("employee_id",), "employee", ("employee_id",)),
        Reference(("department_id",), "department", ("department_id",)),
    ),
)

# One row each time a ticket is given to somebody.
ASSIGNMENT_LOG = TableSpec(
    "assignment_log",
    (
        Column("log_id", L, True),
        Column("service_order_id", S, True, 12, padded=True),
        Column("employee_id", L, True, 10),
        Column("department_id", S, True, 5, padded=True),
        Column("assigned_at", TS),
    ),
    key=("log_id",),
)

# Raw ticket rows as received: all text, times in a twelve-hour layout.
SERVICE_ORDER_INTAKE = TableSpec(
    "service_order_intake",
    (
        Column("batch_no", L, True),
        Column("received_at", TS, True),
        Column("service_order_id", S, False, 12, padded=True),
        Column("bank_id", S, False, 3, padded=True),
        Column("terminal_id", S, False, 10, padded=True),
        Column("creation_text", S),
        Column("resolution_text", S),
        Column("flm_comments", S, False, 100),
        Column("call_center_comments", S, False, 100),
        Column("engineer_comments", S, False, 100),
        Column("service_order_status", S, False, 100),
    ),
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        BANK,
        DEPARTMENT,
        EMPLOYEE,
        MERCHANT,
        TERMINAL,
        WAREHOUSE,
        STAGING_DEP,
        SERVICE_ORDER,
        SERVICE_ORDER_ASSIGNMENT,
        ASSIGNMENT_LOG,
        SERVICE_ORDER_INTAKE,
    )
}

# The nine domain tables, parents before children.
DOMAIN_TABLES = (
    "bank",
    "department",
    "employee",
    "merchant",
    "terminal",
    "warehouse",
    "staging_dep",
    "service_order",
    "service_order_assignment",
)
