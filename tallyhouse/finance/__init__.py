"""Finance reporting: month-end closes, merchant payouts, currency conversion and chargebacks."""
