SELECT count(*) AS occurrences FROM {high_ticket_transactions}
