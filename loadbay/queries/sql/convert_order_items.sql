SELECT * EXCLUDE (arrived_at) FROM item_rows
