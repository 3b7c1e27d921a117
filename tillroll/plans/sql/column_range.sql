-- Range of visit line sizes the generator draws from.
SELECT MIN(line_size) AS lo, MAX(line_size) AS hi FROM visits
