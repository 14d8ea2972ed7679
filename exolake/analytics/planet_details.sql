-- The detail view.
-- uses: joined_planets, planet_physics, planet_order, habitable_zone_status
SELECT pl_name, planet_type, discovery_year,
       orbital_period_days, orbit_semi_major_axis_au,
       planet_radius_earth_radii, planet_mass_earth_masses,
       orbit_eccentricity, equilibrium_temperature_k,
       insolation_flux_earth_flux, esi, visualization_url,
       density_kgm3, planet_order_in_system, hz_status_from_csv, hz_status_calculated,
       method_name AS detection_method, facility_name AS discovery_facility,
       matched_star AS star_name, st_teff AS star_temperature_k,
       coalesce(spectral_class, 'Unknown') AS star_spectral_class_approx,
       st_lum AS star_luminosity_logsol, st_age AS star_age_gyr, st_met AS star_metallicity_dex,
       matched_system AS system_key, constellation_en AS constellation, distance_pc, distance_ly,
       hz_conservative_inner_au, hz_conservative_outer_au,
       hz_optimistic_inner_au, hz_optimistic_outer_au
FROM joined_planets
JOIN planet_physics USING (pl_name)
JOIN planet_order USING (pl_name)
JOIN habitable_zone_status USING (pl_name)
