"""Generic dimensional-modelling operators, independent of the job-board model."""
