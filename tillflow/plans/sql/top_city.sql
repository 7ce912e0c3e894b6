SELECT city, revenue FROM {revenue_by_city} WHERE rank = 1
