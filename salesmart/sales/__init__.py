"""The sales model: transforms raw customers, products and order lines into the profit aggregate."""
