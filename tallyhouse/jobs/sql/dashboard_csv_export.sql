-- Uses: mart_merchants
SELECT * FROM mart_merchants
