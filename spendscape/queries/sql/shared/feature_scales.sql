-- Count, mean and sample deviation of each feature in feature_values.
SELECT feature, count(*) AS row_count, avg(x) AS mean, stddev_samp(x) AS std_dev
FROM feature_values
GROUP BY feature
