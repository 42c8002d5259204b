"""Historical analyses of archived readings."""
