FROM vaers_vaccines WHERE vax_type = 'FLUX' AND vax_manu <> 'UNKNOWN MANUFACTURER'
