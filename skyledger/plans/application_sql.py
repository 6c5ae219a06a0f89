"""DuckDB reference SQL for the report, computed from the raw airport and booking deliveries."""

from skyledger.domain.rules_sql import (
    AIRPORT_DELIVERY_CTES,
    BOOKING_DELIVERY_CTES,
    ZONES_CTE,
)
from skyledger.plans.destinations_sql import standard_report_sql

REPORT_FROM_DELIVERIES = f"""
WITH {AIRPORT_DELIVERY_CTES}, {BOOKING_DELIVERY_CTES}, {ZONES_CTE}
{standard_report_sql("delivered", "clean_airports")}
"""
