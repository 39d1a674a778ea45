"""Time series analyses of the sensor report history."""
