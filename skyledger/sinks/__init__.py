"""Writers for tables, reports and quarantined records."""
