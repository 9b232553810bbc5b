-- uses: loaded_orders
SELECT * EXCLUDE (loaded_at) FROM loaded_orders
