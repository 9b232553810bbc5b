-- uses: customers_as_of
SELECT * EXCLUDE (as_of) FROM customers_as_of WHERE as_of = DATE '2024-07-01'
