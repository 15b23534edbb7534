"""Student dropout risk on Spark: profiling, modelling, evaluation, explanation and audit."""

__version__ = "0.1.0"
