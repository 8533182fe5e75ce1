"""The star schema as lazy DataFrame plans: staging, history, dimensions and the sales fact.

This package performs no writes. Jobs in the other packages decide what to persist and when.
"""
