-- Each planet's radius, mass and temperature where they are above zero.
-- uses: current_planets
SELECT pl_name,
       if(planet_radius_earth_radii > 0, planet_radius_earth_radii::DOUBLE, NULL) AS r,
       if(planet_mass_earth_masses > 0, planet_mass_earth_masses::DOUBLE, NULL) AS m,
       if(equilibrium_temperature_k > 0, equilibrium_temperature_k::DOUBLE, NULL) AS t
FROM current_planets
