"""Reference SQL (DuckDB dialect) stating what some queries return, for cross-checks.

Each ``.sql`` file sits beside the code of the query it describes and reads
the input tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

REFERENCE_SQL_FILES = {
    "confirmed_raw_lines": _ROOT / "sources" / "sql" / "confirmed_raw_lines.sql",
    "latest_good_batch": _ROOT / "sources" / "sql" / "latest_good_batch.sql",
    "pending_feed_files": _ROOT / "sources" / "sql" / "pending_feed_files.sql",
    "load_ledger_summary": _ROOT / "sources" / "sql" / "load_ledger_summary.sql",
    "stage_order_items": _ROOT / "plans" / "sql" / "stage_order_items.sql",
    "stage_customers": _ROOT / "plans" / "sql" / "stage_customers.sql",
    "stage_products": _ROOT / "plans" / "sql" / "stage_products.sql",
    "customer_dimension_integrity": _ROOT / "plans" / "sql" / "customer_dimension_integrity.sql",
    "feed_type_rejects": _ROOT / "plans" / "sql" / "feed_type_rejects.sql",
    "duplicate_feed_lines": _ROOT / "plans" / "sql" / "duplicate_feed_lines.sql",
    "build_dim_date": _ROOT / "plans" / "sql" / "build_dim_date.sql",
    "seed_dim_shipping_mode": _ROOT / "plans" / "sql" / "seed_dim_shipping_mode.sql",
    "stage_batches": _ROOT / "plans" / "sql" / "stage_batches.sql",
    "run_health_report": _ROOT / "plans" / "sql" / "run_health_report.sql",
    "task_duration_stats": _ROOT / "plans" / "sql" / "task_duration_stats.sql",
    "daily_run_outcomes": _ROOT / "plans" / "sql" / "daily_run_outcomes.sql",
}


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    return {name: path.read_text() for name, path in REFERENCE_SQL_FILES.items()}
