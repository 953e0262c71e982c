SELECT * FROM $extreme_changes WHERE side = 'best'
