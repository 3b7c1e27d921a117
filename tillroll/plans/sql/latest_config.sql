-- The generator config version in force.
SELECT * FROM day_gen_visits_config ORDER BY dt DESC, id DESC LIMIT 1
