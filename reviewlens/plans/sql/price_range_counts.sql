SELECT attributes.RestaurantsPriceRange2 AS RestaurantsPriceRange2, count(*) AS count
FROM business
GROUP BY attributes.RestaurantsPriceRange2
