SELECT category, revenue FROM {revenue_by_category} WHERE rank = 1
