"""Statistical models of the survey data.

Spark aggregates the data into sufficient statistics and applies the fitted model. On the driver,
NumPy array sizes are bounded by a parameter, such as the number of headline series.
"""
