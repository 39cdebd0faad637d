-- Ratings, rank and delivery-time percentiles per courier and month.
-- uses: join_delivery_star
SELECT
    courier_id,
    delivery_month,
    deliveries,
    low_ratings,
    rate_avg,
    rank() OVER (PARTITION BY delivery_month ORDER BY rate_avg DESC) AS rating_rank,
    times[(len(times) + 1) // 2] AS median_seconds,
    times[(9 * len(times) + 9) // 10] AS p90_seconds
FROM (
    SELECT
        courier_id,
        delivery_month,
        count(*) AS deliveries,
        count(*) FILTER (rate < 4) AS low_ratings,
        sum(rate::BIGINT) AS stars,
        ((sign(stars) * ((200 * abs(stars) + deliveries) // (2 * deliveries)))::BIGINT * 0.01)
            ::DECIMAL(14, 2) AS rate_avg,
        list_sort(list(seconds_taken) FILTER (seconds_taken >= 0)) AS times
    FROM join_delivery_star
    GROUP BY courier_id, delivery_month
)
