"""Web order analytics: parsing JSON line items from order exports and matching orders to promotions."""
