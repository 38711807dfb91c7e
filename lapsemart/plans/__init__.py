"""Batch jobs that load and maintain the warehouse.

Each module has up to three layers: DataFrame transformations, steps that apply them within a
``Load``, and jobs with the signature ``(spark, data_dir, warehouse_dir=None)`` that run the steps
and publish the result.
"""
