SELECT * EXCLUDE (analysis_date) FROM $ranked_movers WHERE movement_type = 'gainer'
