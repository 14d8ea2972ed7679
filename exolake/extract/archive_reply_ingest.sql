-- The typed lines of the usable replies.
-- uses: missing_markers, reply_lines, archive_reply_audit
WITH cells AS (
    SELECT line.reply_id, line.line_no,
           [line.fields[list_position(header.fields, name)]
            FOR name IN ['hostname', 'pl_name', 'disc_year', 'pl_orbper', 'pl_orbsmax',
                         'pl_rade', 'pl_masse', 'pl_orbeccen', 'pl_eqt', 'pl_insol']] AS texts
    FROM reply_lines line
    JOIN reply_lines header ON header.reply_id = line.reply_id AND header.line_no = 0
    WHERE line.line_no > 0
      AND line.reply_id IN (SELECT reply_id FROM archive_reply_audit WHERE outcome = 'ok')
), typed AS (
    SELECT *, [TRY_CAST(regexp_extract(
        cell, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *$', 1
    ) AS DOUBLE) FOR cell IN texts] AS numbers
    FROM cells
)
SELECT reply_id, line_no::INTEGER AS line_no,
       if(texts[1] IN (FROM missing_markers), NULL, texts[1]) AS star_name_api,
       if(texts[2] IN (FROM missing_markers), NULL, texts[2]) AS pl_name,
       if(numbers[3] = floor(numbers[3]), TRY_CAST(numbers[3] AS INTEGER), NULL) AS discovery_year,
       numbers[4] AS orbital_period_days, numbers[5] AS orbit_semi_major_axis_au,
       numbers[6] AS planet_radius_earth_radii, numbers[7] AS planet_mass_earth_masses,
       numbers[8] AS orbit_eccentricity, numbers[9] AS equilibrium_temperature_k,
       numbers[10] AS insolation_flux_earth_flux
FROM typed
