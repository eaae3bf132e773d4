"""Merchant, customer, trend, channel and risk analytics on cleaned payments."""
