"""Estimators and fitted models. Those with ``fit`` and ``transform`` are ``pyspark.ml`` stages."""
