WITH daily AS (${location_days})
SELECT country, observation_date, category,
    row_number() OVER (
        PARTITION BY country, observation_date, category
        ORDER BY if(category = 'coldest', measure, -measure), location_key) AS rank_no,
    location_key, city, measure
FROM (
    SELECT *, 'hottest' AS category, high AS measure FROM daily
    UNION ALL SELECT *, 'coldest', low FROM daily
    UNION ALL SELECT *, 'wettest', rain::DOUBLE FROM daily WHERE rain > 0
    UNION ALL SELECT *, 'windiest', wind FROM daily
)
QUALIFY rank_no <= 3
