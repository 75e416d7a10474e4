"""Business logic for rental listings, implemented as DataFrame transformations that write no output."""
