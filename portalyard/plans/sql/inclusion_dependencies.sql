SELECT * FROM inclusions
