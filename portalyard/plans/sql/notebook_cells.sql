SELECT * FROM first_cells
