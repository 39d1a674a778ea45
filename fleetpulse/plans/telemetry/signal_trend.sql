SELECT sensor, count(*) AS reports, avg(rssi) AS mean_rssi, regr_slope(rssi, elapsed) AS slope_per_day,
       regr_intercept(rssi, elapsed) AS fitted_rssi
FROM (SELECT *, (epoch_us(reported_at) - epoch_us(TIMESTAMP '2024-01-31 01:00')) / 86400e6 AS elapsed
      FROM daily WHERE rssi < 0)
GROUP BY sensor HAVING count(DISTINCT report_day) >= 7 AND slope_per_day < -0.3
