"""Prediction and scoring models trained on payment data, designed to be verifiable."""
