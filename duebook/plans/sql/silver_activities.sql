SELECT * FROM clean_activities
