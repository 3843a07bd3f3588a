"""The catalogue of public software, and the administrations that register, publish and reuse it."""
