SELECT rank, category, revenue, transactions FROM {revenue_by_category} WHERE rank <= 3
