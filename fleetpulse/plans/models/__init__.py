"""MLlib models trained on fleet data. Only coefficients and summary statistics are collected to the driver."""
