-- nested: struct columns in the result
SELECT b.business_id, b.name, b.address, b.city, b.state, b.postal_code, b.latitude,
       b.longitude, b.stars, b.is_open, b.categories, b.attributes, b.hours,
       r.review_id, r.user_id, r.text, r.stars AS review_stars
FROM business b JOIN review r ON b.business_id = r.business_id
WHERE b.state = 'AZ'
