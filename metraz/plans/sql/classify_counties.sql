SELECT teryt_code, name, voivodeship, subregion_code, subregion_name, county_type
FROM classified WHERE fetched_on = (SELECT max(fetched_on) FROM admin_units)
