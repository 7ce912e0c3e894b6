SELECT row_number() OVER (ORDER BY total_depense DESC, user_id)::INTEGER AS rank, *
FROM {user_spend}
QUALIFY rank <= 10
