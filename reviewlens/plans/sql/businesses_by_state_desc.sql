-- nested: struct columns in the result
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
       is_open, categories, attributes, hours
FROM business
ORDER BY state DESC NULLS LAST
