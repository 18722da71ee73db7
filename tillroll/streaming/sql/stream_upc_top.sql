SELECT * EXCLUDE (side) FROM corrected_upc_ranking WHERE side = 'top'
