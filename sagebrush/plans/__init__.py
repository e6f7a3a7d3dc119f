"""Jobs: whole plans over the raw zone, built from the operators."""
