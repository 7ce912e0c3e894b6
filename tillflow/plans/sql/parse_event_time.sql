SELECT transaction_id, "timestamp" FROM {union_batches} WHERE origin = 'export'
