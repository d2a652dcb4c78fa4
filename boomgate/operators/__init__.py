"""DataFrame transformations that build the layers, and the skew-safe primitives they use."""
