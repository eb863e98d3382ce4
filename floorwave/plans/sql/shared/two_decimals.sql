round_even((({})::DECIMAL(30, 9) * 100)::DOUBLE, 0) / 100
