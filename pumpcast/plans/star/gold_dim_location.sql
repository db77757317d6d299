SELECT location_key, city, state, region, latitude, longitude FROM bronze_locations
