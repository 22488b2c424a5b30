"""Restaurant menu and order line analysis: prices, order sizes, popularity and top orders."""
