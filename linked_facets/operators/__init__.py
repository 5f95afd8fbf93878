"""Generic DataFrame transformations that are independent of the bioactivity schema."""
