-- Three families of query series, slot by slot, with period, baseline, score and anomaly.
WITH queries AS (
    SELECT 'user_days' AS family, user_name, 90 AS n, event_time::DATE - DATE '2025-01-01' AS i
    FROM labelled_history WHERE action_name = 'BATCH COMPLETED'
    UNION ALL
    SELECT 'estate_days', '', 30, event_time::DATE - DATE '2025-03-02'
    FROM labelled_history WHERE action_name = 'BATCH COMPLETED'
    UNION ALL
    SELECT 'user_quarters', user_name, 96, hour(event_time) * 4 + minute(event_time) // 15
    FROM structured_events WHERE action_name = 'BATCH COMPLETED' AND event_time::DATE = '2025-03-31'
), counted AS (
    SELECT family, user_name, n, i, count(*) AS y FROM queries WHERE i >= 0 AND i < n GROUP BY ALL
), filled AS (
    SELECT family, user_name, n, i, coalesce(y, 0) AS y
    FROM (SELECT *, unnest(range(n)) AS i FROM (SELECT DISTINCT family, user_name, n FROM counted))
    LEFT JOIN counted USING (family, user_name, n, i)
), detrended AS (
    SELECT *, y - regr_intercept(y, i) OVER s - regr_slope(y, i) OVER s * i AS d
    FROM filled
    WINDOW s AS (PARTITION BY family, user_name)
), products AS (
    SELECT family, user_name, n, later.i - earlier.i AS k, sum(earlier.d * later.d) AS product
    FROM detrended AS earlier JOIN detrended AS later USING (family, user_name, n)
    WHERE later.i >= earlier.i
    GROUP BY ALL
), correlations AS (
    SELECT *, first(product) OVER s AS squares, round(product / squares, 9) AS a
    FROM products
    WINDOW s AS (PARTITION BY family, user_name ORDER BY k)
), peaks AS (
    SELECT family, user_name, k, a
    FROM correlations
    WINDOW s AS (PARTITION BY family, user_name ORDER BY k)
    QUALIFY squares >= 1e-9 AND k BETWEEN 2 AND n // 2
        AND a >= 0.6 AND a > lag(a) OVER s AND a >= lead(a) OVER s
), periods AS (
    SELECT DISTINCT ON (family, user_name) * FROM peaks ORDER BY a DESC, k
), seasons AS (
    SELECT *, if(k IS NULL, 0, median(d) OVER (PARTITION BY family, user_name, i % k)) AS season
    FROM detrended LEFT JOIN periods USING (family, user_name)
), fitted AS (
    SELECT *, season + if(family = 'user_quarters',
                          regr_intercept(y - season, i) OVER s
                              + regr_slope(y - season, i) OVER s * i,
                          avg(y - season) OVER s) AS expected
    FROM seasons
    WINDOW s AS (PARTITION BY family, user_name)
), fenced AS (
    SELECT *, y - expected AS r,
           quantile_cont(y - expected, 0.1) OVER s AS lo,
           quantile_cont(y - expected, 0.9) OVER s AS hi
    FROM fitted
    WINDOW s AS (PARTITION BY family, user_name)
)
SELECT family, user_name, i::INTEGER AS slot, y AS queries,
       coalesce(k, 0)::INTEGER AS period,
       a AS strength,
       round(expected, 6) AS baseline,
       round(CASE WHEN r > hi THEN r - hi WHEN r < lo THEN r - lo ELSE 0 END
             / greatest(0.5263 * (hi - lo), 1), 6) AS score,
       CASE WHEN score > 1.5 THEN 1 WHEN score < -1.5 THEN -1 ELSE 0 END AS anomaly
FROM fenced
