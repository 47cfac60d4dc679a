SELECT * FROM clean_ptps
