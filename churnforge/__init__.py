"""churnforge: Spark-native operators for building and judging yes/no predictors.

Every operator takes and returns Spark DataFrames. Profiling, cleaning,
splitting, feature derivation, preprocessing, cross-validation, model
training, threshold choice and model comparison all run as Spark jobs;
only small statistics (class counts, fitted coefficients, metric rows)
ever reach the driver.
"""

__version__ = "0.1.0"
