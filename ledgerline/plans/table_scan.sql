SELECT * FROM deposits
