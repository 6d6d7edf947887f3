"""What-if analysis of recommendations under different periods, prices and assumptions."""
