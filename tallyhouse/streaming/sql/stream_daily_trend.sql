-- Uses: mart_daily_trend
SELECT * FROM mart_daily_trend
