SELECT * FROM dependencies WHERE 100 * n_violations <= n_rows
