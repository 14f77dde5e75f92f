WITH rides AS (
    SELECT pickup_time, epoch(pickup_time) AS started, started + ceil(duration_min * 60) AS ended
    FROM ${clean_deliveries}
    WHERE pickup_time IS NOT NULL AND duration_min > 0
), pickups AS (
    SELECT pickup_time AS moment, count(*) AS starts FROM rides GROUP BY ALL
), loads AS (
    SELECT moment, starts, count(*) AS under_way
    FROM pickups JOIN rides ON started <= epoch(moment) AND epoch(moment) < ended
    GROUP BY ALL
)
SELECT moment::DATE AS pickup_date, sum(starts)::BIGINT AS rides, max(under_way) AS peak_rides,
    first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM loads
GROUP BY pickup_date
