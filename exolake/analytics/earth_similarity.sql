-- The Earth similarity index and its factors.
-- uses: positive_parameters
SELECT pl_name,
       pow(1 - abs((r - 1) / (r + 1)), 0.57) AS radius_term,
       pow(1 - abs((m / pow(r, 3) - 1) / (m / pow(r, 3) + 1)), 1.07) AS density_term,
       pow(1 - abs((sqrt(m / r) - 1) / (sqrt(m / r) + 1)), 0.70) AS escape_term,
       pow(1 - abs((t - 255) / (t + 255)), 5.58) AS temperature_term,
       pow(radius_term * density_term * escape_term * temperature_term, 0.25) AS esi_computed
FROM positive_parameters
