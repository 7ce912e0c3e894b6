SELECT city, revenue, share_pct FROM {dashboard_cities}
