"""Block purchase recommendations per series and offer."""
