-- Which inputs of the Earth similarity index each planet lacks.
-- uses: joined_planets
SELECT method_name, facility_name, discovery_year, esi,
       planet_radius_earth_radii IS NULL AS radius_missing,
       planet_mass_earth_masses IS NULL AS mass_missing,
       equilibrium_temperature_k IS NULL AS temperature_missing
FROM joined_planets
