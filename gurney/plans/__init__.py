"""Restartable batch jobs that chain operators, validate the results and publish them."""
