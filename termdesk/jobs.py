"""Entry points: each job reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet file per
table (``bank.parquet``, ``service_order.parquet`` and so on). Report parameters keep
their defaults; call the functions in ``termdesk.plans`` directly to change them.
Jobs that write tables take ``out_dir``; without it they write below a new folder
under the session's checkpoint folder.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdesk.operators import constraints
from termdesk.plans import assignment_log, backlog, banks, causes, change, forecast, intake, loading, model, quality, sla, staff, stock, summaries, volume
from termdesk.schema import DOMAIN_TABLES, QUANTITY_RULE
from termdesk.sources import catalog, deliveries
from termdesk.streaming import compliance as streaming_compliance
from termdesk.streaming import intake as streaming_intake
from termdesk.streaming import volume as streaming_volume
from termdesk.sources.desk import Desk
from termdesk.sources.sinks import output_folder, write_table
from termdesk.sources.tables import read_table, table_path


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _tables(spark: SparkSession, folder: str, names=DOMAIN_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


# SLA and resolution time


def sla_compliance_before(spark: SparkSession, folder: str) -> DataFrame:
    return sla.sla_compliance_before(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def sla_compliance_after(spark: SparkSession, folder: str) -> DataFrame:
    return sla.sla_compliance_after(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def sla_compliance_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return sla.sla_compliance_by_period(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def compliance_change_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return sla.compliance_change_by_bank(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def sla_compliance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return sla.sla_compliance_monthly(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def resolution_history(spark: SparkSession, folder: str) -> DataFrame:
    return sla.resolution_history(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def engineer_sla(spark: SparkSession, folder: str) -> DataFrame:
    return sla.engineer_sla(
        _t(spark, folder, "service_order_assignment"), _t(spark, folder, "service_order"), _t(spark, folder, "bank")
    )


def engineer_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return sla.engineer_compliance(
        _t(spark, folder, "service_order_assignment"), _t(spark, folder, "service_order"), _t(spark, folder, "bank")
    )


def sla_breaches_before(spark: SparkSession, folder: str) -> DataFrame:
    return sla.sla_breaches_before(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def sla_breaches_before_compat(spark: SparkSession, folder: str) -> DataFrame:
    return sla.sla_breaches_before_compat(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def resolution_hours_compat(spark: SparkSession, folder: str) -> DataFrame:
    return sla.resolution_hours_compat(_t(spark, folder, "service_order"))


def resolution_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sla.resolution_hours_quantiles(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


# Volume


def tickets_per_terminal(spark: SparkSession, folder: str) -> DataFrame:
    return volume.tickets_per_terminal(_t(spark, folder, "service_order"))


def tickets_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    return volume.tickets_per_bank(_t(spark, folder, "service_order"))


def status_per_terminal(spark: SparkSession, folder: str) -> DataFrame:
    return volume.status_per_terminal(_t(spark, folder, "service_order"))


def status_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    return volume.status_per_bank(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def status_profile(spark: SparkSession, folder: str) -> DataFrame:
    return volume.status_profile(_t(spark, folder, "service_order"))


def terminals_without_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return volume.terminals_without_tickets(_t(spark, folder, "terminal"), _t(spark, folder, "service_order"))


def merchant_ticket_load(spark: SparkSession, folder: str) -> DataFrame:
    return volume.merchant_ticket_load(_t(spark, folder, "service_order"), _t(spark, folder, "terminal"))


def distinct_terminals_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return volume.distinct_terminals_monthly(_t(spark, folder, "service_order"))


def top_terminals_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    return volume.top_terminals_per_bank(_t(spark, folder, "service_order"))


# Banks


def bank_sla_terms(spark: SparkSession, folder: str) -> DataFrame:
    return banks.bank_sla_terms(_t(spark, folder, "bank"))


def strictest_sla_banks(spark: SparkSession, folder: str) -> DataFrame:
    return banks.strictest_sla_banks(_t(spark, folder, "bank"))


# Comments and root causes


def engineer_comments(spark: SparkSession, folder: str) -> DataFrame:
    return causes.engineer_comments(_t(spark, folder, "service_order"))


def root_causes_before(spark: SparkSession, folder: str) -> DataFrame:
    return causes.root_causes_before(_t(spark, folder, "service_order"))


def phone_fix_count(spark: SparkSession, folder: str) -> DataFrame:
    return causes.phone_fix_count(_t(spark, folder, "service_order"))


def phone_fix_rate_after(spark: SparkSession, folder: str) -> DataFrame:
    return causes.phone_fix_rate_after(_t(spark, folder, "service_order"))


def reset_fix_rate_before(spark: SparkSession, folder: str) -> DataFrame:
    return causes.reset_fix_rate_before(_t(spark, folder, "service_order"))


def phone_fix_rate_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return causes.phone_fix_rate_by_bank(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def root_cause_shift(spark: SparkSession, folder: str) -> DataFrame:
    return causes.root_cause_shift(_t(spark, folder, "service_order"))


def phone_fix_variants(spark: SparkSession, folder: str) -> DataFrame:
    return causes.phone_fix_variants(_t(spark, folder, "service_order"))


# Summaries


def order_summary_before(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.order_summary_before(_t(spark, folder, "service_order"))


def order_summary_after(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.order_summary_after(_t(spark, folder, "service_order"))


# Staff


def order_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the assignment bridge through a second catalog name, as the source report does."""
    assignment = _t(spark, folder, "service_order_assignment")
    catalog.register_view(assignment, "service_order_assignment")
    bridge = catalog.synonym(spark, "order_assignment_bridge", "service_order_assignment")
    return staff.order_assignments(bridge, _t(spark, folder, "employee"), _t(spark, folder, "department"))


def cross_department_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return staff.cross_department_assignments(
        _t(spark, folder, "service_order_assignment"), _t(spark, folder, "employee")
    )


def department_workload(spark: SparkSession, folder: str) -> DataFrame:
    return staff.department_workload(
        _t(spark, folder, "service_order_assignment"), _t(spark, folder, "employee"), _t(spark, folder, "department")
    )


def staff_hierarchy_levels(spark: SparkSession, folder: str) -> DataFrame:
    return staff.staff_hierarchy_levels(_t(spark, folder, "employee"))


def parse_hire_dates(spark: SparkSession, folder: str) -> DataFrame:
    return staff.parse_hire_dates(_t(spark, folder, "employee"))


def department_view(spark: SparkSession, folder: str, dept: str = "D2", view_name: str = "department_staff") -> DataFrame:
    """Publishes one department's staff as a named view and returns it read by that name."""
    catalog.register_view(staff.department_staff(_t(spark, folder, "employee"), dept), view_name)
    return spark.table(view_name)


# Stock


def stock_reorder(spark: SparkSession, folder: str) -> DataFrame:
    staging = catalog.rename_column(_t(spark, folder, "staging_dep"), "mini_stock", "min_stock")
    return stock.stock_reorder(staging, _t(spark, folder, "warehouse"))


def stock_reorder_compat(spark: SparkSession, folder: str) -> DataFrame:
    staging = catalog.rename_column(_t(spark, folder, "staging_dep"), "mini_stock", "min_stock")
    return stock.stock_reorder_compat(staging, _t(spark, folder, "warehouse"))


def warehouse_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    return stock.warehouse_shortfall(_t(spark, folder, "staging_dep"), _t(spark, folder, "warehouse"))


# Backlog


def open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.open_backlog(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.daily_backlog(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def repeat_faults(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.repeat_faults(_t(spark, folder, "service_order"))


# Data quality


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(_tables(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(_tables(spark, folder))


def composite_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.composite_key_violations(_tables(spark, folder))


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_orphans(_tables(spark, folder))


def composite_foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.composite_foreign_key_orphans(_tables(spark, folder))


def supervisor_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.supervisor_orphans(_t(spark, folder, "employee"))


def predicate_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.predicate_violations(_t(spark, folder, "bank"), _t(spark, folder, "warehouse"))


def type_bounds_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.type_bounds_violations(_tables(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_profile(_tables(spark, folder))


def add_quantity_constraint(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Try to attach quantity > -1 to the stored warehouse table; record it only if no row breaks it.

    The table's name in the catalog is by default made from its path.
    """
    path = table_path(folder, "warehouse")
    table = table or f"default.warehouse_{zlib.crc32(path.encode()):08x}"
    stored = catalog.register_table(spark, table, path)
    result = quality.add_quantity_constraint(stored)
    if result.select("added").first()["added"]:
        catalog.record_rule(spark, table, QUANTITY_RULE.name, QUANTITY_RULE.sql)
    return result


def ticket_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ticket_time_anomalies(_t(spark, folder, "service_order"))


def terminal_bank_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.terminal_bank_mismatch(_t(spark, folder, "service_order"), _t(spark, folder, "terminal"))


# Validated loading


def _load(spark: SparkSession, validated: DataFrame, out: str, name: str) -> DataFrame:
    return deliveries.load(Desk(spark, out), name, validated)


def load_bank(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "load-bank")
    return _load(spark, loading.validate_bank(_t(spark, folder, "bank")), out, "bank")


def load_department(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "load-department")
    return _load(spark, loading.validate_department(_t(spark, folder, "department")), out, "department")


def load_employee(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "load-employee")
    validated = loading.validate_employee(_t(spark, folder, "employee"), _t(spark, folder, "department"))
    return _load(spark, validated, out, "employee")


def load_terminal(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "load-terminal")
    merchants = _load(spark, loading.validate_merchant(_t(spark, folder, "merchant")), out, "merchant")
    validated = loading.validate_terminal(_t(spark, folder, "terminal"), _t(spark, folder, "bank"), merchants)
    return _load(spark, validated, out, "terminal")


def load_stock(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "load-stock")
    stock_rows = _load(spark, loading.validate_warehouse(_t(spark, folder, "warehouse")), out, "warehouse")
    validated = loading.validate_staging(_t(spark, folder, "staging_dep"), _t(spark, folder, "department"), stock_rows)
    return _load(spark, validated, out, "staging_dep")


def load_service_order(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "load-service-order")
    validated = loading.validate_service_order(
        _t(spark, folder, "service_order"), _t(spark, folder, "bank"), _t(spark, folder, "terminal")
    )
    return _load(spark, validated, out, "service_order")


def load_assignment(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "load-assignment")
    validated = loading.validate_assignment(
        _t(spark, folder, "service_order_assignment"),
        _t(spark, folder, "service_order"),
        _t(spark, folder, "employee"),
        _t(spark, folder, "department"),
    )
    return _load(spark, validated, out, "service_order_assignment")


def department_view_insert_check(
    spark: SparkSession, folder: str, dept: str = "D2", out_dir: str | None = None
) -> DataFrame:
    """Which staff rows a view checked on one department would accept as writes.

    Refused rows are written to a quarantine; the decision per row is returned.
    """
    out = output_folder(spark, out_dir, "view-check")
    employee = _t(spark, folder, "employee")
    accepted, refused = constraints.predicate_split(employee, F.rtrim("department_id") == dept)
    write_table(refused, f"{out}/employee_view_quarantine")
    return accepted.select("employee_id", F.lit(True).alias("accepted")).unionByName(
        refused.select("employee_id", F.lit(False).alias("accepted"))
    )


# Intake


def parse_intake_times(spark: SparkSession, folder: str) -> DataFrame:
    return intake.parse_intake_times(_t(spark, folder, "service_order_intake"))


def _judge(spark: SparkSession, folder: str, rows: DataFrame, stored: DataFrame) -> DataFrame:
    return intake.judge_batches(rows, stored, _t(spark, folder, "bank"), _t(spark, folder, "terminal"))


def intake_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return intake.batch_summary(_judge(spark, folder, _t(spark, folder, "service_order_intake"), _t(spark, folder, "service_order")))


def append_intake_batches(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Judge the intake batches in order and append accepted tickets to the ticket table.

    The tables are written to a desk in ``out_dir`` that stands on ``folder``, so reports read the appended
    tickets there beside the stored ones. A later run judges only rows that are new; the decision on every row
    judged so far is returned.
    """
    desk = Desk(spark, output_folder(spark, out_dir, "intake"), base=folder)
    deliveries.append_intake(desk, _t(spark, folder, "service_order_intake"))
    return deliveries.intake_decisions(desk).select("batch_no", "received_at", "service_order_id", "reasons", "accepted")


def close_tickets_from_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resolve stored tickets that a later intake row reports closed, and list all tickets.

    The updated ticket table is written to a desk in ``out_dir`` that stands on ``folder``; reports on it see
    the closed tickets. Running again there changes nothing.
    """
    desk = Desk(spark, output_folder(spark, out_dir, "close-tickets"), base=folder)
    return deliveries.close_tickets(desk, _t(spark, folder, "service_order_intake")).select(
        "service_order_id", "service_order_resolution_time", "flm_comments", "engineer_comments", "service_order_status", "updated"
    )


def refresh_service_desk(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all nine tables, append the ticket intake, and report compliance from the written tables."""
    desk = Desk(spark, output_folder(spark, out_dir, "service-desk"))
    deliveries.load_all(desk, _tables(spark, folder))
    deliveries.append_intake(desk, _t(spark, folder, "service_order_intake"))
    return sla.sla_compliance_with_intake(desk.loaded("service_order"), desk.loaded("bank"))


# Streaming


def _stream_folders(spark: SparkSession, out_dir: str | None, purpose: str) -> tuple[str, str]:
    out = output_folder(spark, out_dir, purpose)
    return out, f"{out}/_checkpoint"


def stream_ticket_volume_hourly(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Runs the hourly volume stream over the ticket file in ``folder`` until it is read."""
    out, ck = _stream_folders(spark, out_dir, "stream-volume")
    return streaming_volume.run_hourly_volume(spark, folder, out, ck, file_glob="service_order.parquet")


def stream_sla_compliance_daily(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, out_dir, "stream-compliance")
    return streaming_compliance.run_daily_compliance(
        spark, folder, _t(spark, folder, "bank"), out, ck, file_glob="service_order.parquet"
    )


def stream_intake_append(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out, ck = _stream_folders(spark, out_dir, "stream-intake")
    desk = Desk(spark, out, base=folder)
    return streaming_intake.run_intake_append(desk, folder, ck, file_glob="service_order_intake.parquet", complete=True)


# Models and forecasts


def breach_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.breach_risk_model(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def ticket_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.ticket_volume_forecast(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


# Further reports


def sla_compliance_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return sla.sla_compliance_by_department(
        _t(spark, folder, "service_order_assignment"), _t(spark, folder, "service_order"), _t(spark, folder, "bank")
    )


def backlog_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.backlog_age_profile(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def first_time_fix_rate(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.first_time_fix_rate(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def compliance_by_assignee_count(spark: SparkSession, folder: str) -> DataFrame:
    return sla.compliance_by_assignee_count(
        _t(spark, folder, "service_order_assignment"), _t(spark, folder, "service_order"), _t(spark, folder, "bank")
    )

# Who held which ticket


def engineer_handover_chain(spark: SparkSession, folder: str) -> DataFrame:
    return assignment_log.engineer_handover_chain(_t(spark, folder, "assignment_log"), _t(spark, folder, "service_order"))


def engineer_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    return assignment_log.engineer_peak_load(_t(spark, folder, "assignment_log"), _t(spark, folder, "service_order"))


def department_paths(spark: SparkSession, folder: str) -> DataFrame:
    return assignment_log.department_paths(_t(spark, folder, "assignment_log"), _t(spark, folder, "service_order"))


# Did the process change help


def process_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    return change.process_change_effect(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def compliance_change_day(spark: SparkSession, folder: str) -> DataFrame:
    return change.compliance_change_day(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))


def time_to_resolution_curve(spark: SparkSession, folder: str) -> DataFrame:
    return change.time_to_resolution_curve(_t(spark, folder, "service_order"), _t(spark, folder, "bank"))
