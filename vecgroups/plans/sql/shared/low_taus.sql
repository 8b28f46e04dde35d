-- The thresholds of the exact search.
SELECT unnest([20, 50, 310, 360, 410]) AS tau
