"""Reports on the rounds and kills of accepted logs."""
