SELECT * FROM clean_settlements
