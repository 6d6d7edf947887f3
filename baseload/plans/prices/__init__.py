"""The price list, published price files and the offers derived from them."""
