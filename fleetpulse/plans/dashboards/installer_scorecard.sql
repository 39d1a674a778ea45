SELECT user_id, profile AS user_profile, count(*) AS positions, count(DISTINCT facility_id) AS facilities,
       count(*) FILTER (last_signal_at IS NULL) AS never_reported,
       count(*) FILTER (silent AND last_signal_at < activated_at + INTERVAL 720 HOUR) AS early_failures,
       (never_reported + early_failures) / count(*) AS failure_share
FROM live JOIN app_users ON user_id = updated_by GROUP BY user_id, profile
