"""Forecast models: inputs, distributed fitting, evaluation, storage and scoring."""
