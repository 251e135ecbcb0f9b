SELECT * EXCLUDE (accuracy) FROM ($worst_hit)
