"""Distributed training: classifiers, calibration, clustering and topic modelling."""
