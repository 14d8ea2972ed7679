-- The archive's rows under the catalogue's column names, with NaN as null.
SELECT row_no, hostname AS star_name_api, pl_name, disc_year AS discovery_year,
       if(isnan(pl_orbper), NULL, pl_orbper) AS orbital_period_days,
       if(isnan(pl_orbsmax), NULL, pl_orbsmax) AS orbit_semi_major_axis_au,
       if(isnan(pl_rade), NULL, pl_rade) AS planet_radius_earth_radii,
       if(isnan(pl_masse), NULL, pl_masse) AS planet_mass_earth_masses,
       if(isnan(pl_orbeccen), NULL, pl_orbeccen) AS orbit_eccentricity,
       if(isnan(pl_eqt), NULL, pl_eqt) AS equilibrium_temperature_k,
       if(isnan(pl_insol), NULL, pl_insol) AS insolation_flux_earth_flux
FROM archive_planets
