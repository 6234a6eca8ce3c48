SELECT * FROM managed
