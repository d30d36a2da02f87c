"""Regression models that train on Spark: a median, ridge regression, boosted trees and a neural network.

Cross-validation fits one model per split. Every model fits all of its splits together, so that they share each
pass over the rows; ``doortime.models.fitting`` has the interfaces.
"""
