"""Runnable jobs: each takes a Spark session and the folder of input tables.

Jobs that the model defines as writes (loads, builds, merges) store their
tables through :class:`cadence.plans.warehouse.Warehouse` and return what they
wrote, read back; reports return a lazy DataFrame.
"""
