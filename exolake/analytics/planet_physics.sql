-- Density and escape velocity.
-- uses: positive_parameters
SELECT pl_name, (m * 5.972e24 / (4 / 3 * pi() * pow(r * 6371000, 3)))::FLOAT AS density_kgm3,
       m / pow(r, 3) AS density_earth, sqrt(m / r) AS escape_velocity_earth
FROM positive_parameters
