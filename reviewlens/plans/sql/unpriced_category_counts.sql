SELECT categories, count(*) AS count
FROM business
WHERE attributes.RestaurantsPriceRange2 = 'None'
GROUP BY categories
