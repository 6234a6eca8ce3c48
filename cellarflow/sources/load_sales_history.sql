SELECT * FROM clean_history
