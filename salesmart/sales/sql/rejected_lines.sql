SELECT * EXCLUDE (is_valid) FROM orders_checked WHERE NOT is_valid
