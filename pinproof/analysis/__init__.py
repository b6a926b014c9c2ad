"""DataFrame transformations that validate and report on the register, field visits and map."""
