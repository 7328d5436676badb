SELECT * FROM stored_cells
