-- Each planet's position around its star.
-- uses: current_planets
SELECT pl_name, star_name, if(star_name IS NULL, NULL, row_number() OVER (
    PARTITION BY star_name ORDER BY orbit_semi_major_axis_au NULLS LAST, pl_name
))::INTEGER AS planet_order_in_system
FROM current_planets
