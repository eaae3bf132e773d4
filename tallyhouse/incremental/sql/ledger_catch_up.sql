-- The ledger must agree with the stream of corrections over the silver table.
-- Uses: stream_merchant_totals
SELECT * FROM stream_merchant_totals
