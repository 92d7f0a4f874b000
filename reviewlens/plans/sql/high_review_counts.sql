SELECT b.name, r.stars AS review_stars, count(*) AS count
FROM business b JOIN review r ON b.business_id = r.business_id
WHERE b.state = 'NV' AND b.city = 'North Las Vegas' AND r.stars >= 4
GROUP BY b.name, r.stars
