SELECT payment_method, transactions, share_pct FROM {dashboard_payments}
