"""Reports delivered to plants, and the option lists used to request them."""
