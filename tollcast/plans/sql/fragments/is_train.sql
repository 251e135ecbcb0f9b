($key_number % 100 < 80)
