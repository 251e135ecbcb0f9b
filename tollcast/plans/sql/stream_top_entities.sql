$worst_hit
