SELECT total_users, total_cities, total_categories FROM {report_summary}
