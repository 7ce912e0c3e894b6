SELECT * EXCLUDE (origin) FROM {union_batches} WHERE origin = 'export'
