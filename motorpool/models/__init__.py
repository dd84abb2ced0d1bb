"""Forecasts, predictions and scores. Like the plans, each job takes a session and a source."""
