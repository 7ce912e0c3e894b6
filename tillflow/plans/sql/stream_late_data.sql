SELECT * FROM {window_revenue_backfill}
